"""A fake Spark Kafka connector with one partition, stored under the ``folder`` option's path."""

import json
import time
from datetime import datetime
from pathlib import Path

from pyspark.sql import datasource

RECORD_SCHEMA = """key binary, value binary, topic string, partition int, offset bigint,
    timestamp timestamp, timestampType int"""


def make_fake_kafka_connector():
    """Return the fake data source class.

    The classes are defined locally so that Spark pickles them by value and workers do not need to
    import this module.
    """

    def read_records(options):
        paths = sorted(Path(options["folder"]).glob(f"{options['subscribe']}-*"))
        pairs = [pair for path in paths for pair in json.loads(path.read_text())]
        return [
            (
                key.encode(),
                value.encode(),
                options["subscribe"],
                0,
                offset,
                datetime(2025, 1, 6),
                0,
            )
            for offset, (key, value) in enumerate(pairs)
        ]

    class OptionsMixin:
        def __init__(self, options):
            self.options = options

    class Writer(OptionsMixin, datasource.DataSourceWriter):
        def write(self, rows):
            path = Path(
                self.options["folder"], f"{self.options['topic']}-{time.time_ns()}"
            )
            path.write_text(json.dumps([(row.key, row.value) for row in rows]))
            return datasource.WriterCommitMessage()

    class Reader(OptionsMixin, datasource.DataSourceReader):
        def read(self, _partition):
            return iter(read_records(self.options))

    class StreamReader(OptionsMixin, datasource.DataSourceStreamReader):
        def initialOffset(self):
            return {"offset": 0}

        def latestOffset(self):
            return {"offset": len(read_records(self.options))}

        def partitions(self, start, end):
            return [datasource.InputPartition(slice(start["offset"], end["offset"]))]

        def read(self, partition):
            return iter(read_records(self.options)[partition.value])

    class KafkaDouble(datasource.DataSource):
        def schema(self):
            return RECORD_SCHEMA

        def writer(self, _schema, _overwrite):
            return Writer(self.options)

        def reader(self, schema):
            return Reader(self.options)

        def streamReader(self, schema):
            return StreamReader(self.options)

    return KafkaDouble
