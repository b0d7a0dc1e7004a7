"""Schemas of the job's intermediate and output datasets."""

from pyspark.sql.types import (
    ArrayType, BooleanType, LongType, StringType, StructField, StructType,
)

RELATIONSHIP = StructType([
    StructField("doi", StringType()),
    StructField("author_idx", LongType()),
    StructField("author_name", StringType()),
    StructField("affiliation_idx", LongType()),
    StructField("affiliation", StringType()),
    StructField("affiliation_hash", StringType()),
    StructField("existing_ror_id", StringType()),
])

# Where a relationship row comes from, and whether its source gives an organisation id.
LINE_PLACE = StructType([
    StructField("file_path", StringType()),
    StructField("line_no", LongType()),
    StructField("has_id", BooleanType()),
])

MATCH = StructType([
    StructField("affiliation", StringType()),
    StructField("affiliation_hash", StringType()),
    StructField("ror_id", StringType()),
])

FAILED = StructType([
    StructField("affiliation", StringType()),
    StructField("affiliation_hash", StringType()),
    StructField("error", StringType()),
])

ORG_NAME = StructType([
    StructField("value", StringType()),
    StructField("types", ArrayType(StringType())),
    StructField("lang", StringType()),
])

REGISTRY_RECORD = StructType([
    StructField("id", StringType()),
    StructField("names", ArrayType(ORG_NAME)),
])

ENRICHED_AFFILIATION = StructType([
    StructField("name", StringType()),
    StructField("affiliationIdentifier", StringType()),
    StructField("affiliationIdentifierScheme", StringType()),
    StructField("schemeUri", StringType()),
])

ENRICHED_WORK = StructType([
    StructField("doi", StringType()),
    StructField("creators", ArrayType(StructType([
        StructField("name", StringType()),
        StructField("affiliation", ArrayType(ENRICHED_AFFILIATION)),
    ]))),
])

ID_COUNT = StructType([
    StructField("ror_id", StringType()),
    StructField("ror_name", StringType()),
    StructField("count", LongType()),
])

DISAGREEMENT = StructType([
    StructField("type", StringType()),
    StructField("affiliation", StringType()),
    StructField("affiliation_hash", StringType()),
    StructField("ror_ids", ArrayType(ID_COUNT)),
    StructField("existing_ror_id", StringType()),
    StructField("existing_ror_name", StringType()),
    StructField("existing_count", LongType()),
    StructField("matched_ror_id", StringType()),
    StructField("matched_ror_name", StringType()),
])

RESPONSE = StructType([
    StructField("items", ArrayType(StructType([
        StructField("chosen", BooleanType()),
        StructField("organization", StructType([StructField("id", StringType())])),
    ]))),
])
