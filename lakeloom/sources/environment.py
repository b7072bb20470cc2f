"""Select the feed implementation for an ingest spec."""

from __future__ import annotations

from dataclasses import dataclass, field

from lakeloom.plans.spec import IngestSpec
from lakeloom.sources.avro_messages import AvroTopicFeed
from lakeloom.sources.delimited_files import DelimitedFileFeed
from lakeloom.sources.feed import Feed
from lakeloom.sources.json_records import JsonFileFeed
from lakeloom.sources.landing import FolderLanding, Landing
from lakeloom.sources.messages import JsonTopicFeed
from lakeloom.sources.parquet_files import ParquetFileFeed
from lakeloom.sources.registry import SchemaRegistry, RestSchemaRegistry
from lakeloom.sources.topics import KafkaBrokers, TopicSource
from lakeloom.sources.xml_files import XmlFiles
from lakeloom.storage.table import Table

FILE_FEEDS = {
    "json": JsonFileFeed,
    "csv": DelimitedFileFeed,
    "parquet": ParquetFileFeed,
    "xml": XmlFiles,
}


@dataclass(frozen=True)
class Sources:
    """External systems used by an ingest. Defaults to plain directories and the spec's brokers and registry."""

    landing: Landing = field(default_factory=FolderLanding)
    topics: TopicSource = field(default_factory=KafkaBrokers)
    registry: SchemaRegistry | None = None

    def feed(self, spec: IngestSpec, table: Table) -> Feed:
        spec.check()
        if spec.format == "kafka_json":
            return JsonTopicFeed(spec, table, self.topics)
        if spec.format == "kafka_avro":
            return AvroTopicFeed(
                spec,
                table,
                self.topics,
                self.registry or RestSchemaRegistry.from_spec(spec),
            )
        return FILE_FEEDS[spec.format](spec, table, self.landing)
