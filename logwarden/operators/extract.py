"""Parse text into columns, evaluating each regular expression only once per row.

Catalyst's predicate pushdown moves a filter below a projection by inlining the projected expression
into the filter. For a regular expression, that doubles or triples the cost of the whole scan.
Filters on a generator's output are not pushed down, so these operators pass values through a
single-element ``explode`` as an optimization barrier.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.functions.text import WHITESPACE, anchor_pattern, trim


def _evaluate_once(value: Column) -> Column:
    return F.explode(F.array(value))


def _is_clean_line_sql(text_col: str) -> str:
    """Build a SQL predicate that checks for a single line with no trailing whitespace."""
    return f"substring(binary({text_col}), -1) > X'20' AND NOT contains({text_col}, chr(10))"


@dataclass(frozen=True)
class LineFormat:
    """A line format: a header of several fields followed by a ``message``.

    ``pattern`` defines the format, with one capture group per field. Nearly all lines begin with
    the stricter, ASCII-only ``usual_header`` and take a fast path: the SQL expressions in ``cuts``
    extract the same fields from the matched ``header`` at a fraction of the cost, and fields that
    a query does not select cost nothing.
    """

    pattern: str
    usual_header: str
    cuts: Mapping[str, str]

    def matches(self, text_col: str) -> Column:
        """Return whether the trimmed ``text_col`` matches this format, or null for null input."""
        is_fast_path = F.expr(_is_clean_line_sql(text_col)) & F.col(text_col).rlike(
            rf"\A{self.usual_header}"
        )
        return F.when(is_fast_path, True).otherwise(
            trim(text_col).rlike(anchor_pattern(self.pattern))
        )

    def with_fields(
        self, rows: DataFrame, text_col: str, keep_unmatched: bool = False
    ) -> DataFrame:
        """Add the fields parsed from ``text_col``. Unmatched rows are dropped, or get nulls if kept."""
        is_clean_sql = _is_clean_line_sql(text_col)
        header_sql = rf"if({is_clean_sql}, regexp_extract({text_col}, r'\A{self.usual_header}', 0), '')"
        pattern_sql = f"r'{anchor_pattern(self.pattern)}'"
        trimmed_sql = f"btrim({text_col}, string(X'{WHITESPACE.encode().hex()}'))"
        matches_sql = f"{trimmed_sql} RLIKE {pattern_sql}"

        header_df = rows.selectExpr("*", f"explode(array({header_sql})) AS header")
        if not keep_unmatched:
            header_df, matches_sql = (
                header_df.filter(f"header != '' OR {matches_sql}"),
                "true",
            )
        fast_path_exprs = {
            **self.cuts,
            "message": f"string(substring(binary({text_col}), length(header) + 1))",
        }
        field_exprs = (
            f"CASE WHEN header != '' THEN {expr}"
            f" WHEN {matches_sql} THEN regexp_extract({trimmed_sql}, {pattern_sql}, {group}) END AS {name}"
            for group, (name, expr) in enumerate(fast_path_exprs.items(), 1)
        )
        return header_df.selectExpr("* EXCEPT (header)", *field_exprs)


def extract_regex_groups(
    rows: DataFrame, text_col: str, pattern: str, names: Sequence[str]
) -> DataFrame:
    """Match the entire trimmed ``text_col`` and add the capture groups as the columns ``names``.

    Rows that do not match are dropped. The groups are packed into one newline-delimited string,
    so only the first group may contain a newline. The first group must also be non-empty.
    """
    group_order = [*range(2, len(names) + 1), 1]
    packed_groups = F.regexp_replace(
        trim(text_col),
        anchor_pattern(pattern) + "|(?s:.+)",
        "\n".join(f"${n}" for n in group_order),
    )
    split_df = rows.withColumn(
        "_groups", _evaluate_once(F.split(packed_groups, "\n", len(names)))
    )
    groups = {
        name: F.get("_groups", group_order.index(n)) for n, name in enumerate(names, 1)
    }
    return split_df.filter(groups[names[0]] != "").withColumns(groups).drop("_groups")


def computed_once(rows: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so that downstream filters do not recompute ``columns``."""
    for column in columns:
        rows = rows.withColumn(column, _evaluate_once(F.col(column)))
    return rows


def where_present(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the derived ``columns``, without recomputing them."""
    for column in columns:
        rows = computed_once(rows, column).filter(F.col(column).isNotNull())
    return rows
