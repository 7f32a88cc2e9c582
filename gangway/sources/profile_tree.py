"""Read and write the profile store's export format: JSON lines shaped `{"Users": {uid: document}}`."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    create_map,
    explode_outer,
    expr,
    get,
    isnull,
    lit,
    map_filter,
    map_keys,
    max_by,
    parse_json,
    size,
    struct,
    to_json,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from gangway.functions.cards import card_brand, normalize_card_number, last_four
from gangway.functions.text import first_matching_rule
from gangway.primitives.joins import lookup_join
from gangway.schemas import PATCH, PROFILE_FIELDS

_ROOT_KEY = "Users"
# JSON field names are the column names in camelCase, with these exceptions.
_IRREGULAR_NAMES = {"dob": "DOB", "zip": "Zip"}
_RAW_CARD_NUMBER_PATH = "$.cardInfo.cardNumber"


def _to_json_field_name(column: str) -> str:
    first, *rest = column.split("_")
    return _IRREGULAR_NAMES.get(
        column, first + "".join(word.capitalize() for word in rest)
    )


def _rename_fields(data_type: DataType, rename: Callable[[str], str]) -> DataType:
    if not isinstance(data_type, StructType):
        return data_type
    return StructType(
        [
            StructField(rename(field.name), _rename_fields(field.dataType, rename))
            for field in data_type
        ]
    )


_DOCUMENT_SCHEMA = _rename_fields(PATCH, _to_json_field_name)


def _parse_children(line_col: str) -> Column:
    """Parse a line into a map of uid to JSON value, or null if it is not a valid profile tree."""
    # The parser stops after the first value, so wrap the line in an array to make trailing text a parse error.
    values = try_parse_json(concat(lit("["), line_col, lit(",null]"))).try_cast(
        "array<variant>"
    )
    return when(
        size(values) == 2,
        try_variant_get(get(values, 0), f"$.{_ROOT_KEY}", "map<string,variant>"),
    )


def child_names(line_col: str) -> Column:
    """Return the keys of all child nodes in a line, or null if it is not a valid profile tree."""
    return map_keys(_parse_children(line_col))


def drop_children(line_col: str, names_col: str) -> Column:
    """Re-serialize a valid profile tree line without the child nodes listed in the array column `names_col`."""
    retained = parse_json(
        to_json(
            map_filter(
                _parse_children(line_col),
                lambda key, _: ~array_contains(names_col, key),
            )
        )
    )
    root = parse_json(line_col).cast("map<string,variant>")
    return to_json(
        transform_values(
            root, lambda key, value: when(key == _ROOT_KEY, retained).otherwise(value)
        )
    )


def _mask_card(profile: Column, card_number: Column) -> Column:
    masked = profile.withField("card_info.brand", card_brand(card_number)).withField(
        "card_info.last4", last_four(card_number)
    )
    return when(card_number.isNull(), profile).otherwise(masked)


def parse_profile_tree(shards: DataFrame) -> DataFrame:
    """Parse `(shard_id, line)` rows into one row per child node, masking raw card numbers.

    `fault` is 'malformed_line' (one row for the whole line), 'not_a_document', or null for a child
    with a valid `profile`. Invalid rows do not retain their raw text, which may contain card numbers.
    """
    children = shards.select(
        "shard_id", _parse_children("line").alias("children")
    ).select(
        "shard_id",
        isnull("children").alias("malformed"),
        explode_outer("children").alias("uid", "child"),
    )
    document = try_variant_get("child", "$", _DOCUMENT_SCHEMA.simpleString()).cast(
        PATCH
    )
    documents = children.where("malformed OR uid IS NOT NULL").select(
        "shard_id",
        "uid",
        when(col("uid") != "", document).alias("profile"),
        normalize_card_number(
            try_variant_get("child", _RAW_CARD_NUMBER_PATH, "string")
        ).alias("number"),
    )
    error_rules = {"malformed_line": isnull("uid"), "not_a_document": isnull("profile")}
    return documents.select(
        "shard_id",
        "uid",
        first_matching_rule(error_rules).alias("fault"),
        _mask_card(col("profile"), col("number")).alias("profile"),
    )


def get_latest_profiles(children: DataFrame) -> DataFrame:
    """Return one valid profile per uid, keeping the one with the highest `shard_id`."""
    return (
        children.where(isnull("fault"))
        .groupBy("uid")
        .agg(max_by("profile", "shard_id").alias("profile"))
        .select("uid", "profile.*")
    )


def build_import_report(children: DataFrame) -> DataFrame:
    """Report each parsed child's `status`: its `fault`, 'superseded', or 'loaded' along with its profile."""
    latest_shards = (
        children.where(isnull("fault"))
        .groupBy("uid")
        .agg(F.max("shard_id").alias("newest_shard"))
    )
    status = expr(
        "coalesce(fault, IF(shard_id < newest_shard, 'superseded', 'loaded'))"
    )
    return (
        lookup_join(children, latest_shards, "uid")
        .withColumns(
            {"status": status, "profile": when(status == "loaded", col("profile"))}
        )
        .select("shard_id", "uid", "status", "profile.*")
    )


def read_profile_tree(spark: SparkSession, path: str) -> DataFrame:
    """Parse a folder of JSON lines. `shard_id` is the file path, so paths that sort later take precedence."""
    lines = spark.read.schema("line string").text(path)
    return parse_profile_tree(
        lines.selectExpr("_metadata.file_path AS shard_id", "line")
    )


def write_profile_tree(profiles: DataFrame, path: str) -> None:
    """Write profiles as JSON lines, omitting null fields.

    Writing one profile per line keeps line size independent of data volume and avoids a shuffle.
    """
    users = create_map("uid", struct(*PROFILE_FIELDS).cast(_DOCUMENT_SCHEMA))
    profiles.select(
        to_json(struct(users.alias(_ROOT_KEY)), {"ignoreNullFields": "true"})
    ).write.text(path)
