"""Tarn: Spark jobs for an hourly partitioned lake of JSON messages, its Data Vault and its marts."""

from tarn.model import Hour
from tarn.sources.lake import Lake
from tarn.sources.store import ObjectStore

__all__ = ["Hour", "Lake", "ObjectStore"]
