"""Extract stage: raw work lines -> one row per author-affiliation pair.

Rules (they decide what a row is):

* A line is parsed as JSON; a repeated key keeps its last value.  Blank,
  malformed and non-object lines give nothing.
* doi = ``id`` when it is a JSON string (even empty), else
  ``attributes.doi`` when that is a string, else the work gives nothing.
* ``attributes.creators`` must be an array and a creator's ``affiliation``
  must be an array, else nothing comes from it.
* author_idx and affiliation_idx are 0-based positions in those arrays;
  skipped elements keep their positions, so indices can have gaps.
* A creator needs a string ``name`` (empty allowed).
* An affiliation is a string or an object with a string ``name``; other
  elements and the exact empty string are skipped, whitespace is kept, and
  text is never trimmed, case-folded or normalised.
* existing_ror_id = ``affiliationIdentifier`` when it is a string and
  ``affiliationIdentifierScheme`` is a string equal to ``ROR`` ignoring ASCII
  case.

Plan shape: the line is parsed once into a VARIANT; the two arrays are
guarded with CASE and unnested with ``posexplode_outer`` so no filter on a
parsed field is pushed below the parse (which would inline the parse again);
one filter on the affiliation text sits above both unnests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affil.functions.fingerprint import fingerprint
from affil.functions.json_fields import array_at, at, is_string, parse_whole, string_at

# JSON white space: the only characters allowed around a JSON text.
JSON_SPACE = " \t\r\n"

# Columns of one relationship row, in output order.
RELATIONSHIP_COLUMNS = [
    "doi", "author_idx", "author_name", "affiliation_idx", "affiliation",
    "affiliation_hash", "existing_ror_id",
]

# Columns of a delivered line carried next to the parsed fields.
LINE_COLUMNS = ["file_path", "line_no", "client_id", "landed_at"]


def _first_char(value: Column) -> Column:
    return F.substring(F.ltrim(value, F.lit(JSON_SPACE)), 1, 1)


def _last_char(value: Column) -> Column:
    return F.right(F.rtrim(value, F.lit(JSON_SPACE)), F.lit(1))


def _starts_with(value: Column, ch: str) -> Column:
    # Most lines have no surrounding white space: test the raw text first and
    # only trim (a copy of the line) when that fails.
    return value.startswith(ch) | (_first_char(value) == ch)


def _ends_with(value: Column, ch: str) -> Column:
    return value.endswith(ch) | (_last_char(value) == ch)


def fence(df: DataFrame, column: str) -> DataFrame:
    """Pass ``column`` through a one-element generator.

    A filter on a column derived from the parsed JSON would be pushed below
    the projection that parses, with the parse inlined once per reference in
    the filter.  Filters on a generator's output stay above it, so the parse
    runs once per line.
    """
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(F.array(F.col(column))).alias(column))


def fence_rows(df: DataFrame) -> DataFrame:
    """Pass whole rows through a one-element generator (see ``fence``).

    Filters that later joins infer, or that branches of one plan add, stay
    above it, so branches reading the same aggregation keep identical plans
    below it and share its shuffle instead of each recomputing it.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def work_doi(v: Column) -> Column:
    """DOI of a parsed work: ``id`` when a JSON string, else ``attributes.doi`` when a string."""
    id_field = at(v, "$.id")
    return F.when(is_string(id_field), F.try_variant_get(id_field, "$", "string")).otherwise(
        string_at(v, "$.attributes.doi"))


# Lines above this length, in bytes, may exceed what one VARIANT can hold; they are read field by field.
LONG_LINE = 32 << 20
_FIELDS = ("array<struct<id: variant, attributes: struct<doi: variant, updated: variant, publicationYear: variant, "
           "creators: array<variant>>>>")


def _parsed(value: Column, wanted: Column) -> list[Column]:
    """``v`` and ``long_creators`` of the line texts for which ``wanted`` is true.

    A long line's ``v`` has only the fields of the work that any job reads, but for the creators: each of
    those is a value of its own in ``long_creators``.  If its creators are no list, the line counts as malformed.
    """
    is_long = F.octet_length(value) > LONG_LINE
    fields = F.from_json(F.concat(F.lit("["), value, F.lit("]")), _FIELDS)
    work = F.when(wanted & is_long & (F.size(fields) == 1), F.get(fields, 0))
    attributes = work["attributes"]
    small = F.to_variant_object(F.struct(work["id"].alias("id"), F.struct(
        *[attributes[f].alias(f) for f in ("doi", "updated", "publicationYear")]).alias("attributes")))
    return [F.when(wanted & ~is_long, parse_whole(value)).when(work.isNotNull(), small).alias("v"),
            attributes["creators"].alias("long_creators")]


def _creators(works: DataFrame) -> Column:
    """The creators of works that have a DOI."""
    found = array_at(F.col("v"), "$.attributes.creators")
    if "long_creators" in works.columns:
        found = F.coalesce("long_creators", found)
    return F.when(F.col("doi").isNotNull(), found)


def parse_works(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse each line to a JSON object ``v`` and read its ``doi``.

    A line counts as an object when it parses and its text starts with ``{``
    and ends with ``}`` (the end check rejects a valid object followed by
    trailing text, which the JSON reader alone would accept).
    """
    keep = [c for c in (keep if keep is not None else LINE_COLUMNS) if c in lines.columns]
    value = F.col("value")
    is_object_text = _starts_with(value, "{") & _ends_with(value, "}")
    parsed = lines.select(*keep, *_parsed(value, is_object_text))
    return parsed.select(*keep, "v", "long_creators", work_doi(F.col("v")).alias("doi"))


def read_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse each line once to ``v`` (JSON objects only), ``doi`` and ``reason``: null when the line gives a
    work with a DOI, else 'blank', 'malformed', 'not_object' or 'no_doi' (first that applies)."""
    keep = [c for c in (keep if keep is not None else LINE_COLUMNS) if c in lines.columns]
    value = F.col("value")
    first, last = _first_char(value), _last_char(value)
    opens_object = _starts_with(value, "{")
    # A JSON text must end with the character matching how it starts.
    consistent = F.when(opens_object, _ends_with(value, "}")).otherwise(
        ((first == "[") & (last == "]")) | (first != "["))
    staged = lines.select(
        *keep,
        F.regexp_like(value, F.lit(r"(?U)^\s*$")).alias("_blank"),
        *_parsed(value, consistent),
        opens_object.alias("_object"),
    ).withColumnRenamed("v", "_json")
    with_doi = staged.select(
        *keep, "_blank", "_json", "long_creators", F.when(F.col("_object"), F.col("_json")).alias("v"),
        F.when(F.col("_object"), work_doi(F.col("_json"))).alias("doi"))
    reason = (F.when(F.col("_blank"), "blank")
              .when(F.col("_json").isNull(), "malformed")
              .when(F.col("v").isNull(), "not_object")
              .when(F.col("doi").isNull(), "no_doi"))
    return with_doi.select(*keep, "v", "long_creators", "doi", reason.alias("reason"))


def classify_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every line with its ``doi`` and ``reason`` (see ``read_lines``)."""
    return fence(read_lines(lines, keep).drop("v", "long_creators"), "reason")


# What extracted rows are: relationship rows, or lines that give no work.
RELATIONSHIPS, QUARANTINED = "relationships", "quarantined_lines"


def extracted_rows(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Relationship rows and the lines that give no work with a DOI, from one parse of each line.

    ``table`` tells them apart.  A quarantined line has its ``reason``, or the ``error`` that ended the reading
    of its file where ``lines`` carries one; a relationship row has ``has_id``, whether its source gives an id.
    """
    extra = ["error"] if "error" in lines.columns else []
    works = read_lines(lines, keep=[*keep, *extra])
    if extra:
        works = works.withColumn("reason", F.when(F.col("error").isNotNull(), "unreadable").otherwise(F.col("reason")))
    elements = affiliation_elements(works, keep=[*keep, *extra, "reason"], keep_lines=True)
    is_row = F.coalesce(F.col("affiliation") != "", F.lit(False))
    found = elements.where(is_row | F.col("reason").isNotNull()).select(
        *[c for c in RELATIONSHIP_COLUMNS if c in elements.columns], existing_id(F.col("aff")).alias("existing_ror_id"),
        fingerprint(F.col("affiliation")).alias("affiliation_hash"), *keep, "reason", *extra)
    return found.select(
        *RELATIONSHIP_COLUMNS, *keep, "reason", *extra,
        F.when(F.col("reason").isNull(), RELATIONSHIPS).otherwise(QUARANTINED).alias("table"),
        F.when(F.col("reason").isNull(), F.col("existing_ror_id").isNotNull()).alias("has_id"))


def affiliation_elements(works: DataFrame, keep: list[str] | None = None,
                         keep_lines: bool = False) -> DataFrame:
    """Unnest works into every affiliation element of every creator that is read.

    Output: the kept columns, doi, author_idx, author_name, affiliation_idx,
    the raw element ``aff`` (VARIANT) and the derived ``affiliation`` (null
    when the element does not give a name).  Works without a DOI, creators
    without a string name and non-array fields give no elements; with
    ``keep_lines`` they give a row with null element instead, so every line
    is represented (for counts over lines and elements in one pass).
    """
    keep = [c for c in (keep if keep is not None else LINE_COLUMNS) if c in works.columns]
    creators = _creators(works)
    by_creator = works.select(*keep, "doi", F.posexplode_outer(creators).alias("author_pos", "creator"))
    named = by_creator.select(
        *keep, "doi", "author_pos",
        string_at(F.col("creator"), "$.name").alias("author_name"),
        array_at(F.col("creator"), "$.affiliation").alias("affs"))
    affs = F.when(F.col("author_name").isNotNull(), F.col("affs"))
    by_aff = named.select(*keep, "doi", "author_pos", "author_name",
                          F.posexplode_outer(affs).alias("aff_pos", "aff"))
    name = affiliation_text(F.col("aff"))
    if not keep_lines:
        by_aff = by_aff.where(F.col("aff_pos").isNotNull())
    return by_aff.select(
        *keep, "doi",
        F.col("author_pos").cast("bigint").alias("author_idx"),
        "author_name",
        F.col("aff_pos").cast("bigint").alias("affiliation_idx"),
        "aff",
        name.alias("affiliation"),
    )


def _array_size(arr: Column) -> Column:
    """Size of an array column, 0 when the array is null."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def line_relationship_counts(works: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per parsed line: ``relationships`` (rows it gives) and ``with_existing_id``.

    Same rules as ``affiliation_elements`` plus the non-empty filter, counted
    with array functions over the parsed value, so each line stays one row
    and is parsed once.
    """
    keep = [c for c in (keep if keep is not None else LINE_COLUMNS) if c in works.columns]
    creators = _creators(works)

    def kept(c: Column) -> Column:
        affs = F.when(string_at(c, "$.name").isNotNull(), array_at(c, "$.affiliation"))
        return F.filter(affs, lambda a: F.coalesce(affiliation_text(a) != "", F.lit(False)))

    rows = F.aggregate(creators, F.lit(0).cast("bigint"),
                       lambda acc, c: acc + _array_size(kept(c)))
    with_id = F.aggregate(creators, F.lit(0).cast("bigint"),
                          lambda acc, c: acc + _array_size(
                              F.filter(kept(c), lambda a: existing_id(a).isNotNull())))
    return works.select(*keep, "doi",
                        F.coalesce(rows, F.lit(0)).cast("bigint").alias("relationships"),
                        F.coalesce(with_id, F.lit(0)).cast("bigint").alias("with_existing_id"))


def affiliation_text(aff: Column) -> Column:
    """Text of an affiliation element: the string itself, or an object's string ``name``."""
    return F.when(is_string(aff), F.try_variant_get(aff, "$", "string")).otherwise(
        string_at(aff, "$.name"))


def existing_id(aff: Column) -> Column:
    """Organisation id the source already gives: identifier string under scheme ROR (ASCII case-insensitive)."""
    scheme = string_at(aff, "$.affiliationIdentifierScheme")
    # No non-ASCII character lower-cases to 'r' or 'o', so lower() compares ASCII case only here.
    return F.when(F.lower(scheme) == "ror", string_at(aff, "$.affiliationIdentifier"))


def relationships(lines: DataFrame, keep: list[str] | None = None,
                  with_hash: bool = True) -> DataFrame:
    """Work lines -> relationship rows (see module rules), plus kept line columns.

    The fingerprint is a Python function: queries that do not select
    ``affiliation_hash`` have it pruned from the plan by the optimizer.
    """
    keep = [c for c in (keep if keep is not None else LINE_COLUMNS) if c in lines.columns]
    return work_relationships(parse_works(lines, keep=keep), keep, with_hash)


def publication_year(v: Column) -> Column:
    """``attributes.publicationYear`` of a parsed work when it is a whole number of 1 to 4 digits."""
    year = at(v, "$.attributes.publicationYear")
    number = F.when(F.schema_of_variant(year) == "BIGINT", F.try_variant_get(year, "$", "bigint"))
    return F.when(number.between(0, 9999), number.cast("int"))


def work_relationships(works: DataFrame, keep: list[str], with_hash: bool = True) -> DataFrame:
    """Relationship rows of parsed works (see ``parse_works``), plus the columns ``keep``."""
    elements = affiliation_elements(works, keep=keep)
    rows = elements.where(F.col("affiliation") != "").select(
        *keep, "doi", "author_idx", "author_name", "affiliation_idx", "affiliation",
        existing_id(F.col("aff")).alias("existing_ror_id"))
    if with_hash:
        rows = rows.withColumn("affiliation_hash", fingerprint(F.col("affiliation")))
    cols = [c for c in RELATIONSHIP_COLUMNS if c in rows.columns]
    return rows.select(*cols, *keep)


def element_shape(aff: Column) -> Column:
    """JSON shape of an affiliation element: string, object_named, object_other, null, number, other."""
    schema = F.schema_of_variant(aff)
    return (F.when(schema == "STRING", "string")
            .when(schema.startswith("OBJECT"),
                  F.when(is_string(at(aff, "$.name")), "object_named").otherwise("object_other"))
            .when(schema == "VOID", "null")
            .when(schema.startswith("ARRAY") | (schema == "BOOLEAN"), "other")
            .otherwise("number"))


# Columns of a text digest: two independent 64/32-bit hashes and the byte length.
DIGEST_COLUMNS = ["_h64", "_h32", "_bytes"]
# Bytes of one digest row in a broadcast table (three numbers and row overhead).
DIGEST_ROW_BYTES = 40


def with_digest(lines: DataFrame, column: str = "value") -> DataFrame:
    """Add a compact digest of ``column``: equal texts always have equal digests,
    so grouping by it finds every repeated text while shuffling a few bytes
    per row instead of the text."""
    return lines.select("*", F.xxhash64(column).alias("_h64"), F.hash(column).alias("_h32"),
                        F.octet_length(column).alias("_bytes"))


def repeated_digests(lines: DataFrame) -> DataFrame:
    """Digests (see ``with_digest``) that occur on two or more lines."""
    return (with_digest(lines).groupBy(*DIGEST_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= 2).select(*DIGEST_COLUMNS))
