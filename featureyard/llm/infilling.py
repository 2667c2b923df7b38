"""Fill-in-the-middle training texts (Bavarian et al., 2022), made with SQL functions alone.

A text is a sequence of units: runs of ASCII letters, and single other characters. ``regexp_count`` counts them, and
a hash of the document's id chooses two cuts. The row then gets a pattern of its own with counted possessive groups,
whose single match captures prefix, middle and suffix and puts them in their new order. A possessive group keeps no
places to go back to, so the match takes linear time and no stack.
"""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT_PATTERN = "[A-Za-z]++|[^A-Za-z]"

_PARTS = ("prefix", "middle", "suffix")
_PART_ORDERS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}
_SPLIT_PATTERN = rf"(?s)\A((?:{UNIT_PATTERN}){{%s}}+)((?:{UNIT_PATTERN}){{%s}}+)(.*+)"


@dataclass(frozen=True)
class Sentinels:
    """The marks that stand before the three parts. They must not be able to overlap, or a text could not be rebuilt."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        marks = astuple(self)
        is_inside = any(one in other for one, other in permutations(marks, 2))
        ends = [mark[start:] for mark in marks for start in range(1, len(mark))]
        if is_inside or any(mark.startswith(end) for mark, end in product(marks, ends)):
            raise ValueError(f"The sentinels {marks} can overlap")


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    percent: int = 90,
    spm_percent: int = 20,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Per row its ``doc_id``, ``n_units``, ``form`` and ``output``. Nothing is shuffled.

    About ``percent`` of the texts are rearranged: ``spm_percent`` of those as suffix, prefix, middle ('spm'), and the
    others as prefix, suffix, middle ('psm'). Equal cuts give an empty middle. The rest stay as they are ('plain'),
    as do empty texts, texts that hold a sentinel, and rows without an id. A null text counts as empty.

    Rows are treated one by one and whole, however long, so repeated rows give repeated results and an empty table
    none. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    counted = docs.select(
        "doc_id",
        text.alias("text"),
        F.regexp_count(text, F.lit(UNIT_PATTERN)).cast("bigint").alias("n_units"),
        F.array(
            *[
                F.conv(digest.substr(8 * draw + 1, 8), 16, 10).cast("bigint")
                for draw in range(4)
            ]
        ).alias("draws"),
    )

    text, draws = F.col("text"), F.col("draws")
    has_sentinel = F.array_contains(
        F.array(*map(text.contains, astuple(sentinels))), True
    )
    is_chosen = (text != "") & ~has_sentinel & (draws[2] % 100 < percent)
    form = F.when(
        is_chosen, F.when(draws[3] % 100 < spm_percent, "spm").otherwise("psm")
    ).otherwise("plain")

    cuts = [draws[draw] % (F.col("n_units") + 1) for draw in (0, 1)]
    pattern = F.format_string(
        _SPLIT_PATTERN, F.least(*cuts), F.greatest(*cuts) - F.least(*cuts)
    )
    template = F.when(
        F.col("form") == "spm", _build_replacement_template("spm", sentinels)
    ).otherwise(_build_replacement_template("psm", sentinels))
    output = F.when(F.col("form") == "plain", text).otherwise(
        F.regexp_replace(text, pattern, template)
    )
    return counted.withColumn("form", form).select(
        "doc_id", "n_units", "form", output.alias("output")
    )


def extract_part(
    output: Column, form: Column, part: str, sentinels: Sentinels = Sentinels()
) -> Column:
    """The 'prefix', 'middle' or 'suffix' of a rearranged text; null for a plain one."""
    found = F.substring_index(output, getattr(sentinels, part), -1)
    for mark in astuple(sentinels):
        found = F.substring_index(found, mark, 1)
    return F.when(form != "plain", found)


def restore(output: Column, form: Column, sentinels: Sentinels = Sentinels()) -> Column:
    """The text that ``output`` was made from."""
    return F.coalesce(
        F.concat(*[extract_part(output, form, part, sentinels) for part in _PARTS]),
        output,
    )


def _build_replacement_template(form: str, sentinels: Sentinels) -> str:
    """The replacement that writes each captured part behind its sentinel."""
    marks = {
        part: re.sub(r"[\\$]", r"\\\g<0>", getattr(sentinels, part)) for part in _PARTS
    }
    return "".join(
        f"{marks[part]}${_PARTS.index(part) + 1}" for part in _PART_ORDERS[form]
    )
