"""Reading scores out of lab report JSON.

A report is JSON text with ``categories.<id>.score`` and
``audits.<id>.score``.  Only a JSON *number* is a score: quoted text such as
``"0.9"``, ``true`` and JSON ``null`` are not.  A report that does not parse
as a JSON object (cut off, an array, plain text) yields nothing at all, even
where its first part parsed.

Each report is parsed once with a schema that names only the needed paths;
leaves are ``variant`` so the JSON type of every score stays visible.  A valid
report whose shape the pruned schema cannot hold (for example ``audits`` as an
array) is rare; only such rows are parsed a second time, whole, and read by
path, so they are judged by their content and not by the schema.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, MapType, StringType, StructField, StructType, VariantType

from sitelens.functions.catalog import AUDITS, CATEGORIES

CORRUPT = "_corrupt_report"

_SCORE = StructType([StructField("score", VariantType(), True)])

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def report_schema(categories: list[str] | None = None, audits: list[str] | None = None,
                  all_audits: bool = False) -> StructType:
    """A pruned schema for the parts of a report a job needs."""
    fields = []
    if categories:
        fields.append(StructField(
            "categories", StructType([StructField(c, _SCORE, True) for c in categories]), True))
    if all_audits:
        fields.append(StructField("audits", MapType(StringType(), _SCORE, True), True))
    elif audits:
        fields.append(StructField(
            "audits", StructType([StructField(a, _SCORE, True) for a in audits]), True))
    return StructType(fields)


def parse_report(report: Column | str, categories: list[str] | None = None,
                 audits: list[str] | None = None, all_audits: bool = False) -> Column:
    """Parse a report column once into a struct with the requested parts.

    The struct holds ``fast`` (the pruned parse) and ``whole`` (the full
    document as a variant, computed only when the pruned parse failed).
    """
    col = F.col(report) if isinstance(report, str) else report
    # The parser ignores what follows a complete object.  As the only element of a list
    # before an end mark, a report with anything after it is found out: trailing text or a
    # stray brace hides the mark, and further fields or objects make more elements.
    wrapped = F.concat(F.lit('{"r":['), col, F.lit('],"end":1}'))
    schema = StructType([StructField("r", ArrayType(report_schema(categories, audits, all_audits), True), True),
                         StructField("end", IntegerType(), True), StructField(CORRUPT, StringType(), True)])
    outer = F.from_json(wrapped, schema, {
        "columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE",
        "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    fast = F.get(outer.getField("r"), 0)
    fast_ok = F.coalesce(fast.isNotNull() & outer.getField(CORRUPT).isNull() & (outer.getField("end") == 1)
                         & (F.size(outer.getField("r")) == 1), F.lit(False))
    document = F.try_parse_json(wrapped)
    elements = F.try_variant_get(document, "$.r", "array<variant>")
    whole = F.when(~fast_ok & (F.try_variant_get(document, "$.end", "int") == 1) & (F.size(elements) == 1),
                   F.get(elements, 0))
    # A plain struct would be copied, parser and all, into every expression that reads a part of it.
    return F.when(col.isNotNull(), F.struct(fast.alias("fast"), fast_ok.alias("fast_ok"), whole.alias("whole")))


def category_paths() -> list[str]:
    return [cid for cid, _ in CATEGORIES]


def audit_paths() -> list[str]:
    return [aid for aid, _ in AUDITS]


def _whole_is_object(parsed: Column) -> Column:
    return F.coalesce(F.schema_of_variant(parsed.getField("whole")).startswith("OBJECT"), F.lit(False))


def parsed_ok(parsed: Column) -> Column:
    """The report is non-null and parses as a JSON object; never null."""
    return F.coalesce(parsed.getField("fast_ok"), F.lit(False)) | _whole_is_object(parsed)


def _path(*keys: str) -> str:
    return "$" + "".join(f"['{k}']" for k in keys)


def _score_at(parsed: Column, section: str, key: str) -> Column:
    fast = parsed.getField("fast").getField(section).getField(key).getField("score")
    slow = F.try_variant_get(parsed.getField("whole"), _path(section, key, "score"), "variant")
    return F.when(parsed.getField("fast_ok"), fast).when(_whole_is_object(parsed), slow)


def category_score(parsed: Column, category: str) -> Column:
    """The raw JSON value at ``categories.<category>.score`` (a variant)."""
    return _score_at(parsed, "categories", category)


def audit_score(parsed: Column, audit_id: str) -> Column:
    """The raw JSON value at ``audits.<audit_id>.score`` (a variant)."""
    return _score_at(parsed, "audits", audit_id)


def audit_scores(parsed: Column) -> Column:
    """``audits`` as a map from audit id to the raw value of its ``score`` (a variant); null when absent."""
    fast = F.transform_values(parsed.getField("fast").getField("audits"), lambda _k, v: v.getField("score"))
    entries = F.try_variant_get(parsed.getField("whole"), "$.audits", "map<string,variant>")
    slow = F.transform_values(entries, lambda _k, v: F.try_variant_get(v, "$.score", "variant"))
    return F.when(parsed.getField("fast_ok"), fast).when(_whole_is_object(parsed), slow)


def is_json_number(value: Column) -> Column:
    """True when a variant holds a JSON number; never null."""
    return F.coalesce(F.schema_of_variant(value).rlike(_NUMERIC_TYPES), F.lit(False))


def is_present(value: Column) -> Column:
    """True when the path exists and is not JSON null; never null."""
    return F.coalesce(value.isNotNull() & ~F.is_variant_null(value), F.lit(False))


def number_or_null(value: Column) -> Column:
    """The JSON number as DOUBLE, null for anything else."""
    return F.when(is_json_number(value), F.try_variant_get(value, "$", "double"))


def hundredfold(value: Column) -> Column:
    """100 times a JSON number, computed in decimal so 0.57 gives exactly 57.0."""
    exact = F.try_variant_get(value, "$", "decimal(30,15)")
    scaled = F.coalesce(
        (exact * F.lit(100).cast("decimal(3,0)")).cast("double"),
        F.try_variant_get(value, "$", "double") * F.lit(100.0))
    return F.when(is_json_number(value), scaled)


def passes(value: Column) -> Column:
    """True when the score is a JSON number above 0; never null."""
    return F.coalesce(is_json_number(value) & (F.try_variant_get(value, "$", "double") > 0),
                      F.lit(False))


def complete(parsed: Column) -> Column:
    """All five category scores exist and are not JSON null (numbers or not)."""
    cond = parsed_ok(parsed)
    for cid, _ in CATEGORIES:
        cond = cond & is_present(category_score(parsed, cid))
    return F.coalesce(cond, F.lit(False))
