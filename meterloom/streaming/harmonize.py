"""Consumer that maps records from every source to the common building data model.

The model is an entity-attribute-value table. Each row, or statement, holds the value that a
source collection reports for one attribute of an entity; measurements also have a timestamp.
Unmapped fields are kept under the attribute ``source:field``, so no data is lost.

Statements are stored under their source's entity id. Entity resolution happens at read time:
buildings are matched by building code and supplies by normalized supply code, so a late or
changed code also applies to earlier statements.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    isnull,
    lit,
    map_entries,
    map_filter,
    md5,
    size,
    sort_array,
    split,
    to_json,
    transform,
    trim,
    unix_micros,
    when,
    year,
)

from meterloom.functions.numbers import sensor_number
from meterloom.functions.records import build_row_key, split_key_last
from meterloom.functions.text import null_if_empty
from meterloom.functions.times import parse_epoch, parse_utc_timestamp, utc_date
from meterloom.operators.cells import get_latest_fields
from meterloom.operators.dedupe import keep_latest
from meterloom.operators.joins import prepare_for_skew_join
from meterloom.reports.reconcile import supply_code
from meterloom.session import LARGE_ROW_WRITE_OPTIONS, materialize
from meterloom.settings import DEFAULT_USER
from meterloom.sinks.landing import LandingZone
from meterloom.sinks.topics import HARMONIZE_TOPIC
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.envelopes import MESSAGE_KEY, explode_records, parse_envelopes
from meterloom.streaming.data_model import ENTITY_MAPPINGS
from meterloom.streaming.runner import (
    run_available_batches,
    log_consumed,
    read_message_stream,
)

ENTITY_KEY = ["user_id", "entity_type", "entity_id"]
STATEMENT_KEY = [*ENTITY_KEY, "attribute", "observed_at", "source", "collection"]
STATEMENT_SCHEMA = """
    user_id string, entity_type string, entity_id string, attribute string, observed_at timestamp,
    source string, collection string, value string, number double"""

# Measurements are partitioned by month; all other statements use this partition value.
STATIC_OBSERVED_AT = 0

MAPPING_FIELD_TYPES = {
    "entity_type": "string",
    "id_scheme": "string",
    "id_fields": "array<string>",
    "attributes": "map<string, string>",
    "time_field": "string",
}


def _lookup_mapping_field(field_name: str) -> Column:
    """Look up an ``EntityMapping`` field by the row's source and collection; null if unmapped."""
    lookup_json = json.dumps(
        {name: asdict(mapping)[field_name] for name, mapping in ENTITY_MAPPINGS.items()}
    )
    lookup = from_json(
        lit(lookup_json), f"map<string, {MAPPING_FIELD_TYPES[field_name]}>"
    )
    return lookup[concat_ws("/", "source", "collection")]


def _with_entity_and_time(df: DataFrame, key: Column, raw_time: Column) -> DataFrame:
    """Add entity and observation time columns, plus a rejection ``reason`` for invalid rows."""
    derived_columns = {
        "entity_type": _lookup_mapping_field("entity_type"),
        "entity_id": concat(
            _lookup_mapping_field("id_scheme"), lit(":"), null_if_empty(key)
        ),
        "observed_at": coalesce(parse_epoch(raw_time), parse_utc_timestamp(raw_time)),
    }
    reason = (
        when(isnull("entity_type"), "unknown source or collection")
        .when(isnull("entity_id"), "record without its id")
        .when(
            isnull("observed_at") & _lookup_mapping_field("time_field").isNotNull(),
            "record without a time",
        )
    )
    return df.withColumns(derived_columns).withColumn("reason", reason)


def extract_envelope_records(envelopes: DataFrame) -> DataFrame:
    """Explode parsed envelopes into records with their entity, time and remaining ``fields``."""
    record = col("record")
    time_field = _lookup_mapping_field("time_field")
    envelope_id_fields = F.filter("row_keys", lambda name: ~name.eqNullSafe(time_field))
    id_fields = when(size(envelope_id_fields) > 0, envelope_id_fields).otherwise(
        _lookup_mapping_field("id_fields")
    )
    content_hash = md5(to_json(sort_array(map_entries(record))))
    natural_key = build_row_key(transform(id_fields, lambda name: record[name]))
    key = when(size(id_fields) == 0, content_hash).otherwise(natural_key)
    excluded_fields = array_append(id_fields, time_field)
    fields = map_filter(
        record,
        lambda name, value: value.isNotNull()
        & (array_position(excluded_fields, name) == 0),
    )
    records = explode_records(envelopes).fillna(DEFAULT_USER, ["user_id"])
    return _with_entity_and_time(records, key, record[time_field]).withColumn(
        "fields", fields
    )


def extract_stored_fields(history: DataFrame) -> DataFrame:
    """Return the latest raw fields per ``source``, with entity and time parsed from the row key."""
    is_measurement = _lookup_mapping_field("time_field").isNotNull()
    key_prefix, time_suffix = split_key_last(col("row_key"))
    key = when(is_measurement, key_prefix).otherwise(col("row_key"))
    write_seq = array(unix_micros("written_at"))
    fields = get_latest_fields(history, "source").withColumn("write_seq", write_seq)
    return _with_entity_and_time(fields, key, when(is_measurement, time_suffix))


def build_statements(fields: DataFrame) -> DataFrame:
    """Convert valid fields to statements, keeping the latest write per statement key."""
    field_name = col("field_name")
    attribute = coalesce(
        _lookup_mapping_field("attributes")[field_name],
        concat_ws(":", "source", field_name),
    )
    valid_fields = fields.filter("reason IS NULL").withColumn("attribute", attribute)
    statements = valid_fields.selectExpr(
        *STATEMENT_KEY, "field_value AS value", "write_seq"
    )
    latest = keep_latest(statements, STATEMENT_KEY, "write_seq", "value")
    day = utc_date(col("observed_at"))
    month = coalesce(year(day) * 100 + F.month(day), lit(STATIC_OBSERVED_AT))
    return latest.withColumns({"number": sensor_number(col("value")), "month": month})


def united(statements: DataFrame, static_statements: DataFrame) -> DataFrame:
    """Resolve ``entity_id`` to its canonical id, keeping the source's id as ``record_id``."""
    record_id = col("entity_id")
    value = col("value")
    entity_type = col("entity_type")
    is_building_code = (entity_type == "Building") & (
        col("attribute") == "building_code"
    )
    is_supply_code = (entity_type == "Supply") & (col("attribute") == "supply_code")
    canonical_id = when(is_building_code, _building_id(value)).when(
        is_supply_code, _supply_id(value)
    )
    candidate_ids = static_statements.select(
        *ENTITY_KEY, canonical_id.alias("named_id"), "write_seq"
    ).dropna()
    id_lookup = keep_latest(candidate_ids, ENTITY_KEY, "write_seq", "named_id").drop(
        "write_seq"
    )

    key = get(split(record_id, ":", 2), 1)
    normalized_id = when(record_id.startswith("inventory:"), _building_id(key)).when(
        record_id.startswith("cups:"), _supply_id(key)
    )
    id_columns = {
        "record_id": record_id,
        "entity_id": coalesce("named_id", normalized_id, record_id),
    }
    return (
        statements.join(prepare_for_skew_join(id_lookup), ENTITY_KEY, "left")
        .withColumns(id_columns)
        .drop("named_id")
    )


def _building_id(code: Column) -> Column:
    return concat(lit("inventory:"), null_if_empty(trim(code)))


def _supply_id(cups: Column) -> Column:
    return concat(lit("cups:"), null_if_empty(supply_code(cups)))


class BuildingModel:
    """Warehouse table of statements. Last write wins, regardless of ingestion path or order."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._table = warehouse.keyed(
            "building_model",
            ["month", *STATEMENT_KEY],
            partition_by=["month"],
            version=["write_seq"],
        )

    def add_messages(self, messages: DataFrame, load_id: str) -> None:
        """Harmonize a batch of messages and record reject counts per message and reason."""
        deduplicated = messages.dropDuplicates(list(MESSAGE_KEY))
        envelopes = materialize(
            parse_envelopes(deduplicated).drop("payload"),
            "messages",
            LARGE_ROW_WRITE_OPTIONS,
        )
        records = extract_envelope_records(envelopes)
        self._table.upsert(
            build_statements(
                records.select(
                    "*", explode("fields").alias("field_name", "field_value")
                )
            )
        )
        malformed = envelopes.filter("data IS NULL").select(
            *MESSAGE_KEY, lit("unreadable message")
        )
        rejected = (
            records.filter("reason IS NOT NULL")
            .select(*MESSAGE_KEY, "reason")
            .union(malformed)
        )
        rejects_table = self._warehouse.rejects("harmonize_messages", rejected.columns)
        rejects_table.upsert(rejected.groupBy(*rejected.columns).count())
        log_consumed(envelopes, self._warehouse, "harmonize", load_id)

    def replay(self, history: DataFrame) -> None:
        """Harmonize the latest cells of raw tables, e.g. to backfill after a model change."""
        fields = extract_stored_fields(history)
        self._table.upsert(build_statements(fields))
        key_columns = ["source", "collection", "user_id", "row_key"]
        rejected = (
            fields.filter("reason IS NOT NULL")
            .select(*key_columns, "reason")
            .distinct()
        )
        self._warehouse.rejects("harmonize_rows", key_columns).upsert(rejected)

    def consume(self, messages: DataFrame) -> None:
        """Process all harmonize topic messages that arrived since the last checkpoint."""
        topic_messages = messages.filter(col("topic") == HARMONIZE_TOPIC)
        run_available_batches(
            topic_messages, self._warehouse, "harmonize_consumer", self.add_messages
        )

    def read(self) -> DataFrame:
        """Return the current statements, with entity ids resolved across sources."""
        statements = self._table.read_or_empty(STATEMENT_SCHEMA)
        if not self._table.exists():
            return statements.withColumn("record_id", col("entity_id"))
        return united(
            statements, self._table.read(where=col("month") == STATIC_OBSERVED_AT)
        )


def stream_harmonize_consumer(
    spark: SparkSession,
    data_dir: str,
    *,
    replay: bool = True,
    own_topics: bool = False,
    files_per_batch: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Consume the harmonize topic into the building model.

    If ``replay`` is set, first backfill from the landed raw cells and the warehouse's raw store.
    """
    target = Warehouse(spark, warehouse)
    model = BuildingModel(target)
    if replay:
        source = when(col("collection") == "point_data", "gateway").otherwise(
            "platform"
        )
        model.replay(
            LandingZone(spark, data_dir).read("raw_cells").withColumn("source", source)
        )
        if target.raw.exists():
            model.replay(target.raw.history())
    model.consume(read_message_stream(target, data_dir, own_topics, files_per_batch))
    return model.read()
