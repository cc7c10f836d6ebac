"""Per-environment data locations and configuration, loaded from a TOML file."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from string import Template
from typing import Any

from pyspark.sql import SparkSession

from supplyweave.sources.kafka import KafkaFeeds
from supplyweave.sources.lakehouse import Lakehouse
from supplyweave.sources.landing import FeedSource, Landing


@dataclass(frozen=True)
class Settings:
    """Environment configuration. ``kafka`` holds ``KafkaFeeds`` arguments; if empty, feeds are read from landing files."""

    landing: str
    lake: str
    progress: str | None = None
    environment: str = "dev"
    kafka: Mapping[str, Any] = field(default_factory=dict, repr=False)
    spark: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def load(cls, file: str | None = None, **overrides: str | None) -> Settings:
        """Load settings from an optional TOML file, then apply any overrides that are not ``None``."""
        config = tomllib.loads(Path(file).read_text("utf-8")) if file else {}
        config |= {
            name: value for name, value in overrides.items() if value is not None
        }
        if unknown_keys := config.keys() - cls.__dataclass_fields__.keys():
            raise ValueError(f"Unknown settings: {', '.join(sorted(unknown_keys))}")
        if missing_keys := {"landing", "lake"} - config.keys():
            raise ValueError(f"Missing settings: {', '.join(sorted(missing_keys))}")
        return cls(**config)

    def lakehouse(self, spark: SparkSession) -> Lakehouse:
        """Return the lakehouse that stores this environment's tables and streaming checkpoints."""
        return Lakehouse(spark, self.lake, self.progress)

    def feeds(self, spark: SparkSession) -> FeedSource:
        """Return the configured feed source, expanding ``${NAME}`` environment variables in Kafka options."""
        if not self.kafka:
            return Landing(spark, self.landing)
        options = self.kafka.get("options", {})
        resolved_options = {
            name: Template(str(value)).safe_substitute(os.environ)
            for name, value in options.items()
        }
        return KafkaFeeds(spark, **{**self.kafka, "options": resolved_options})
