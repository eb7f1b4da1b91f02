"""Writers: partitioned and managed catalog tables, Parquet folders, messages, bulk files."""

from boletim.sinks.tables import catalog_audit, storage_audit, write_managed_table, write_partitioned_table
from boletim.sinks.files import export_search_index, write_parquet_snappy
from boletim.sinks.messages import MessageSink, publish_kafka, publish_messages

__all__ = [
    "catalog_audit", "storage_audit", "write_managed_table", "write_partitioned_table",
    "export_search_index", "write_parquet_snappy", "MessageSink", "publish_kafka", "publish_messages",
]
