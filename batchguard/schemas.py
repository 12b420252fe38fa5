"""Declared schemas of the input tables and of the control tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_ORDERS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_total", T.DoubleType()),
    T.StructField("order_date", T.TimestampType()),
    T.StructField("units", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("source_file", T.StringType()),
])
RAW_COLUMNS = [f.name for f in RAW_ORDERS.fields]

LOAD_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("context", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("period_start", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("checked_at", T.TimestampType()),
    T.StructField("input_path", T.StringType()),
    T.StructField("file_count", T.IntegerType()),
])

QUALITY_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("context", T.StringType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("rule_kind", T.StringType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("lower_bound", T.DoubleType()),
    T.StructField("upper_bound", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("max_age_hours", T.DoubleType()),
    T.StructField("freshness_mode", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
])

DIAGNOSIS_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("reply_text", T.StringType()),
])

INCIDENTS = T.StructType([
    T.StructField("incident_id", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("context", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("route", T.StringType()),
    T.StructField("root_cause", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("fix_type", T.StringType()),
    T.StructField("rows_before", T.LongType()),
    T.StructField("rows_after", T.LongType()),
])

ISSUE = T.StructType([
    T.StructField("rule", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("actual_value", T.StringType()),
])

SUMMARY = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("total_rules", T.LongType()),
    T.StructField("passed_rules", T.LongType()),
    T.StructField("failed_rules", T.LongType()),
    T.StructField("anomalies_detected", T.LongType()),
    T.StructField("anomaly_details", T.ArrayType(ISSUE)),
])

# Repair plan carried in a diagnosis reply under "fix_instructions".
FIX_PLAN = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("strategy", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("key_columns", T.ArrayType(T.StringType())),
    T.StructField("keep", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("value", T.StringType()),
    T.StructField("target_type", T.StringType()),
    T.StructField("order_by", T.ArrayType(T.StringType())),
])
