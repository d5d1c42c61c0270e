"""Fill-in-the-middle examples: documents cut in three, with the middle moved to the end.

A text is a row of units, each a word with the white space before it. How many
units there are and where a document is cut follow from regular expressions
alone: the row's own pattern takes ``a`` units, then ``b - a`` more, then the
rest, and one replacement puts the three groups in their new order. Quantifiers
are possessive, so a match is a single pass over the text, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.frames import texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARK = "<[PSM]>"
_BLANK = r"\x20\x09-\x0D"
_UNIT = rf"[{_BLANK}]*+[^{_BLANK}]++|[{_BLANK}]++"
# Groups 1 to 3 of a match are prefix, middle and suffix.
_ORDER = {"spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2", "psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2"}


def _draws(seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """``doc_id, n, form, output`` for every row of ``docs``.

    ``n`` counts the text's units. ``percent`` of the documents are rearranged,
    and of these ``suffix_first_percent`` have the form ``spm`` (suffix, prefix,
    middle), the others ``psm``. The rest are ``plain``: their output is the text.
    So are empty and null texts, and texts that hold one of the marks themselves.
    Both cuts may fall anywhere between units, at the ends too, so each piece may
    be empty. Rows with one id and text give equal rows; a null id has its own draws.
    """
    first, second, whether, which = _draws(seed)
    marked = F.col("text").rlike(_MARK)
    form = F.when((F.col("text") == "") | marked | (whether % 100 >= percent), "plain").when(
        which % 100 < suffix_first_percent, "spm"
    )
    counted = texts(docs).select(
        "doc_id", "text", F.regexp_count("text", F.lit(_UNIT)).cast("long").alias("n"), form.otherwise("psm").alias("form")
    )
    cuts = [draw % (F.col("n") + 1) for draw in (first, second)]
    start, end = F.least(*cuts), F.greatest(*cuts)
    unit = f"(?:{_UNIT})"
    pattern = F.format_string(rf"(?s)\A({unit}{{%d}}+)({unit}{{%d}}+)(.*+)\z", start, end - start)
    order = F.when(F.col("form") == "spm", _ORDER["spm"]).otherwise(_ORDER["psm"])
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    return counted.select("doc_id", "n", "form", output.alias("output"))


def pieces(output: Column, form: Column) -> Column:
    """``prefix, middle, suffix`` of a rearranged output; NULL for a plain one."""
    # A mark neither begins nor ends like another, so none can arise where a text meets one.
    part = F.split(output, _MARK)
    prefix, suffix = (F.when(form == "spm", F.get(part, a)).otherwise(F.get(part, b)) for a, b in ((2, 1), (1, 2)))
    found = F.struct(prefix.alias("prefix"), F.get(part, 3).alias("middle"), suffix.alias("suffix"))
    return F.when(form != "plain", found)


def restored(output: Column, form: Column) -> Column:
    """The document's text, rebuilt from an output and its form."""
    piece = pieces(output, form)
    return F.when(form == "plain", output).otherwise(F.concat(piece["prefix"], piece["middle"], piece["suffix"]))
