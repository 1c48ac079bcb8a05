"""The cardiovascular exam preset: column names, code labels, bands, ranks and rules.

Every operator in the library takes these values as arguments, so a table with other
columns or other codes can use the same operators with a preset of its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Record key of an exam row. It is not assumed to be unique.
ID_COLUMN = "id"

# The four 0/1 flags. Each is read as a number and clipped to [0, 1] by prepare.
FLAG_COLUMNS = ("smoke", "alco", "active", "cardio")

# Code labels: gender code to label, and cholesterol / glucose level to label.
GENDER_LABELS = {1: "Feminino", 2: "Masculino"}
LEVEL_LABELS = {1: "Normal", 2: "Acima do normal", 3: "Muito acima do normal"}

# Status of a 0/1 flag, in display order (positive first) with its display label.
STATUS_LABELS = {1: "Positivo (1)", 0: "Negativo (0)"}

# Age in days is divided by this to give age in years (no leap days, no rounding).
DAYS_PER_YEAR = 365

# Age bands in years: left-closed edges and their labels (the dashes are U+2013).
AGE_BAND_EDGES = (0, 30, 40, 50, 60, 70, 120)
AGE_BAND_LABELS = ("<30", "30–39", "40–49", "50–59", "60–69", "70+")

# Severity rank of a lower-cased pressure category label; any other label ranks 99.
PRESSURE_RANKS = {
    "normal": 0,
    "elevated": 1,
    "hypertension stage 1": 2,
    "stage 1": 2,
    "htn stage 1": 2,
    "hypertension stage 2": 3,
    "stage 2": 3,
    "htn stage 2": 3,
    "hypertensive crisis": 4,
    "crisis": 4,
}
UNRANKED = 99

# Display label of a numeric pressure code: this prefix followed by the code.
CODE_LABEL_PREFIX = "Código "

# Text that reads as missing in a CSV field: the empty field and these tokens.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# White space stripped from category labels: every character for which Python's
# str.isspace() is true (the Unicode White_Space set plus U+001C to U+001F).
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Clinical columns of an export file, in the canonical header order.
EXPORT_COLUMNS = (
    "id", "age", "gender", "height", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc",
    "smoke", "alco", "active", "cardio", "bp_category_encoded",
)

# Spark type of each export column after parsing; flags and the pressure label stay text.
EXPORT_TYPES = {
    "id": "bigint", "age": "bigint", "gender": "int", "height": "bigint", "weight": "double",
    "ap_hi": "bigint", "ap_lo": "bigint", "cholesterol": "int", "gluc": "int",
    "smoke": "string", "alco": "string", "active": "string", "cardio": "string",
    "bp_category_encoded": "string",
}


@dataclass(frozen=True)
class RangeRule:
    """A value outside [low, high] is a violation; the bounds themselves are valid."""

    name: str
    column: str
    low: float
    high: float
    requires: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return self.requires or (self.column,)


@dataclass(frozen=True)
class LessThanRule:
    """A row where `left` is strictly below `right` is a violation."""

    name: str
    left: str
    right: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.left, self.right)


# Plausibility rules in report order. The three pressure rules need both pressure columns.
PLAUSIBILITY_RULES = (
    LessThanRule("ap_hi < ap_lo", "ap_hi", "ap_lo"),
    RangeRule("ap_hi fora [80, 250]", "ap_hi", 80, 250, requires=("ap_hi", "ap_lo")),
    RangeRule("ap_lo fora [40, 150]", "ap_lo", 40, 150, requires=("ap_hi", "ap_lo")),
    RangeRule("height fora [120, 220] cm", "height", 120, 220),
    RangeRule("weight fora [30, 200] kg", "weight", 30, 200),
)

# Short names of the rule flags, in rule order, used as column names.
RULE_FLAG_NAMES = ("hi_below_lo", "ap_hi_out", "ap_lo_out", "height_out", "weight_out")


@dataclass(frozen=True)
class Bands:
    """Left-closed numeric bands: value in [edges[i], edges[i+1]) gets labels[i]."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError("bands need one more edge than labels")
        if list(self.edges) != sorted(self.edges):
            raise ValueError("band edges must ascend")


AGE_BANDS = Bands(AGE_BAND_EDGES, AGE_BAND_LABELS)


@dataclass(frozen=True)
class Levels:
    """An ordered, declared domain: code -> label, in display order."""

    labels: dict = field(default_factory=dict)

    @property
    def values(self) -> tuple:
        return tuple(self.labels.values())


GENDERS = Levels(GENDER_LABELS)
LEVELS = Levels(LEVEL_LABELS)
