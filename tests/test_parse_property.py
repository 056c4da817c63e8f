"""Property test: Spark's line parser against a brute-force reading of the rules.

The generated lines are made up for the test: random mixes of valid and
invalid integers, Unicode spaces, tabs inside names and stray bytes.
"""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from listenchurn.config import PLAY_LAYOUT
from listenchurn.functions.text import STRIP_CHARS
from listenchurn.operators import parsing

INT_RE = re.compile(r"[+-]?[0-9]+")


def strip(s: str) -> str:
    return s.strip(STRIP_CHARS)


def as_int(s: str):
    t = strip(s)
    if not INT_RE.fullmatch(t):
        return None
    v = int(t)
    return v if -2 ** 63 <= v < 2 ** 63 else None


def brute_force(line: bytes):
    try:
        text = line.decode("utf-8")
    except UnicodeDecodeError:
        return ("invalid_utf8",)
    f = text.split("\t")
    if len(f) < 9:
        return ("too_few_fields",)
    ints = [as_int(x) for x in (f[0], f[2], f[3], f[-3], f[-2], f[-1])]
    if any(v is None for v in ints):
        return ("bad_integer",)
    uid, song_id, song_type, play_time, song_length, paid = ints
    if song_length <= 0 or play_time < 0:
        return ("out_of_range",)
    return (None, uid, strip(f[1]), song_id, song_type, strip(" ".join(f[4:-4])), strip(f[-4]), play_time,
            song_length, paid)


ints = st.sampled_from(["12", "+5", "007", "-1", "0", "1.5", "１２", "1_0", "", " 7 ", "　7\r", "NaN",
                        "9223372036854775807", "9223372036854775808", "-9223372036854775808", "3 4"])
texts = st.sampled_from(["Song", " padded ", "歌手", "A　", "", "x y", " nb", "🎵", "\u001cend\u001f"])


@st.composite
def play_line(draw):
    head = [draw(ints), draw(texts), draw(ints), draw(ints)]
    middle = draw(st.lists(texts, min_size=0, max_size=4))
    tail = [draw(texts), draw(ints), draw(ints), draw(ints)]
    fields = head + middle + tail
    cut = draw(st.integers(min_value=3, max_value=len(fields)))
    line = "\t".join(fields[:cut] if draw(st.booleans()) else fields).encode()
    if draw(st.integers(0, 9)) == 0:
        line += draw(st.sampled_from([b"\xff", b"\xc0\xaf", b"\xed\xa0\x80", b"\xe6\x84"]))
    return line


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(play_line(), min_size=20, max_size=120))
def test_parser_matches_brute_force(spark, generated):
    rows = [("x/20170401_1_play.log", i + 1, dt.datetime(2017, 4, 2), b) for i, b in enumerate(generated)]
    df = spark.createDataFrame(rows, "file_url string, line_no int, ingested_at timestamp, line binary")
    got = {r["line_no"]: r for r in parsing.classify_landed(df, PLAY_LAYOUT).collect()}
    for i, b in enumerate(generated):
        want = brute_force(b)
        r = got[i + 1]
        assert r["reason"] == want[0], (b, r["reason"], want)
        if want[0] is None:
            have = (None, r["uid"], r["device"], r["song_id"], r["song_type"], r["song_name"], r["singer"],
                    r["play_time"], r["song_length"], r["paid_flag"])
            assert have == want, (b, have, want)
