"""Pages with very many unclosed tags take time in proportion to their length."""

import time

import pytest

from listenchurn.llm.main_text import main_text


@pytest.mark.parametrize("tags", ["<b>x ", "<nav><b>x ", "<i>y</i><b>x ", "<div>x "])
def test_many_unclosed_tags(tags):
    start = time.perf_counter()
    text = main_text("<article><p>A first paragraph, long enough to count.</p>" + tags * 100_000)
    assert text.startswith("A first paragraph") and time.perf_counter() - start < 30
