"""Calendars, log layouts, schemas, column lists and model presets.

Nothing in the operators hard-codes a date, a field position or a
parameter: they all take the objects defined here, with the defaults below.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Window:
    """An inclusive date range; `suffix` names the wide-table columns."""

    index: int
    start: dt.date
    end: dt.date
    suffix: str

    def contains(self, day: dt.date) -> bool:
        return self.start <= day <= self.end


def _d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@dataclass(frozen=True)
class Calendar:
    """Observation windows, the labelling window and the recency rule.

    Events are assigned to windows by the date of the file they came from.
    Recency is measured in days from the latest observed event to `cutoff`;
    a listener without observed downloads gets `no_download_recency`.
    """

    observation: tuple[Window, ...]
    label: Window
    cutoff: dt.date
    no_download_recency: int = 60

    @property
    def windows(self) -> tuple[Window, ...]:
        return self.observation + (self.label,)

    @property
    def first_day(self) -> dt.date:
        return min(w.start for w in self.windows)

    @property
    def last_day(self) -> dt.date:
        return max(w.end for w in self.windows)

    @property
    def observed_indexes(self) -> list[int]:
        return [w.index for w in self.observation]

    @staticmethod
    def from_ranges(observation: list[tuple[str, str]], label: tuple[str, str],
                    cutoff: str, no_download_recency: int = 60,
                    suffixes: tuple[str, ...] = ("1st", "2nd", "3rd")) -> "Calendar":
        if len(observation) != len(suffixes):
            raise ValueError("one column suffix is needed per observation window")
        obs = tuple(Window(i + 1, _d(a), _d(b), s)
                    for i, ((a, b), s) in enumerate(zip(observation, suffixes)))
        lab = Window(len(obs) + 1, _d(label[0]), _d(label[1]), "label")
        cal = Calendar(obs, lab, _d(cutoff), no_download_recency)
        days = sorted((w.start, w.end) for w in cal.windows)
        for (a1, b1), (a2, _) in zip(days, days[1:]):
            if a1 > b1 or a2 <= b1:
                raise ValueError("windows must be non-empty and must not overlap")
        return cal


# The default calendar: three 11-day observation windows and a 12-day
# labelling window, 2017-03-29 to 2017-05-12, with recency counted to 2017-05-01.
DEFAULT_CALENDAR = Calendar.from_ranges(
    observation=[("2017-03-29", "2017-04-08"),
                 ("2017-04-09", "2017-04-19"),
                 ("2017-04-20", "2017-04-30")],
    label=("2017-05-01", "2017-05-12"),
    cutoff="2017-05-01",
    no_download_recency=60,
)


@dataclass(frozen=True)
class LogLayout:
    """Field layout of one log kind.

    `head` fields are counted from the start of the line, `tail` fields from
    the end; everything between is joined with single spaces as `middle`.
    Each field is (name, is_integer).
    """

    kind: str
    head: tuple[tuple[str, bool], ...]
    middle: str
    tail: tuple[tuple[str, bool], ...]
    range_checked: bool = False

    @property
    def min_fields(self) -> int:
        return len(self.head) + len(self.tail) + 1

    @property
    def columns(self) -> list[str]:
        return [n for n, _ in self.head] + [self.middle] + [n for n, _ in self.tail]

    @property
    def integer_columns(self) -> list[str]:
        return [n for n, i in self.head + self.tail if i]


PLAY_LAYOUT = LogLayout(
    kind="play",
    head=(("uid", True), ("device", False), ("song_id", True), ("song_type", True)),
    middle="song_name",
    tail=(("singer", False), ("play_time", True), ("song_length", True), ("paid_flag", True)),
    range_checked=True,
)

DOWNLOAD_LAYOUT = LogLayout(
    kind="down",
    head=(("uid", True), ("device", False), ("song_id", True)),
    middle="song_name",
    tail=(("singer", False), ("some_flag", True)),
)

LAYOUTS = {"play": PLAY_LAYOUT, "down": DOWNLOAD_LAYOUT}

# Declared schema of a landed line table (play_lines, download_lines).
LINE_TABLE_SCHEMA = T.StructType([
    T.StructField("file_url", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("line", T.BinaryType()),
])

MANIFEST_SCHEMA = T.StructType([T.StructField("entry", T.StringType())])

ARCHIVE_TABLE_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

# Reject reasons, in the order they are tested.
LINE_REASONS = ("invalid_utf8", "bad_date", "too_few_fields", "bad_integer", "out_of_range")
ARCHIVE_REASONS = ("bad_date", "fetch_failed", "bad_archive")

PLAY_MEASURES = ("play_freq", "play_perc", "play_songs", "play_singers", "play_sum")
DOWNLOAD_MEASURES = ("down_freq", "down_singers")


def play_columns(cal: Calendar = DEFAULT_CALENDAR) -> list[str]:
    return [f"{m}_{w.suffix}" for w in cal.observation for m in PLAY_MEASURES]


def download_columns(cal: Calendar = DEFAULT_CALENDAR) -> list[str]:
    return [f"{m}_{w.suffix}" for w in cal.observation for m in DOWNLOAD_MEASURES]


def table_features(cal: Calendar = DEFAULT_CALENDAR) -> list[str]:
    """The features in modelling-table order (recencies after each log)."""
    return play_columns(cal) + ["days_from_lastplay"] + download_columns(cal) + ["days_from_lastdown"]


def model_features(cal: Calendar = DEFAULT_CALENDAR) -> list[str]:
    """The features in model order: both recencies come last."""
    return play_columns(cal) + download_columns(cal) + ["days_from_lastplay", "days_from_lastdown"]


def churn_table_schema(cal: Calendar = DEFAULT_CALENDAR) -> T.StructType:
    fields = [T.StructField("uid", T.LongType())]
    for c in table_features(cal):
        t = T.DoubleType() if c.startswith("play_perc") else T.LongType()
        fields.append(T.StructField(c, t))
    fields.append(T.StructField("label", T.BooleanType()))
    return T.StructType(fields)


# Columns changed by the preparation steps.
PLAY_SUM_COLUMNS = ("play_sum_1st", "play_sum_2nd", "play_sum_3rd")
PLAY_SUM_CAP = 475000
LOG_COLUMNS = ("play_freq_1st", "play_freq_2nd", "play_freq_3rd", "play_songs_3rd",
               "play_singers_3rd", "down_singers_1st", "down_singers_2nd", "down_singers_3rd")
LOG_OF_ZERO = -1.0

# Summary percentiles and their column names.
SUMMARY_PERCENTILES = ((0.01, "p1"), (0.025, "p2_5"), (0.25, "p25"), (0.5, "p50"),
                       (0.75, "p75"), (0.975, "p97_5"), (0.99, "p99"))
TRIM_PERCENTILE = 0.99
PERC_DECIMALS = 6

SPLIT_SEED = 16
TEST_SHARE = 0.3
NUM_FOLDS = 5


@dataclass(frozen=True)
class ModelPresets:
    """Model parameters: first tries, grids and the final choices."""

    logistic_first: tuple[str, float] = ("l2", 10.0)
    logistic_grid_c: tuple[float, ...] = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)
    logistic_grid_penalty: tuple[str, ...] = ("l1", "l2")
    logistic_final: tuple[str, float] = ("l1", 0.01)
    bayes_smoothing: float = 0.5
    forest_first: dict = field(default_factory=lambda: {"max_depth": 25, "num_trees": 200, "min_leaf": 10})
    forest_grid_depth: int = 15
    forest_grid_trees: tuple[int, ...] = (100, 150, 200, 250, 300)
    forest_grid_leaf: tuple[int, ...] = (10, 15)
    # Boosting: learning rate 0.1, row and column samples 0.8, logistic loss.
    boost_rate: float = 0.1
    boost_subsample: float = 0.8
    boost_colsample: float = 0.8
    boost_first: dict = field(default_factory=lambda: {"max_depth": 5, "rounds": 80, "min_child_weight": 1})
    boost_grid_depth: tuple[int, ...] = (8, 10, 12)
    boost_grid_rounds: int = 200
    boost_grid_child_weight: int = 6
    boost_final: dict = field(default_factory=lambda: {"max_depth": 8, "rounds": 200, "min_child_weight": 6})


PRESETS = ModelPresets()
