"""Structured Streaming ingestion of export files as they are delivered."""

from boxflow.streaming.ingest import DELIVERY_SCHEMA, IngestTargets, run_ingest, start_ingest

__all__ = ["DELIVERY_SCHEMA", "IngestTargets", "run_ingest", "start_ingest"]
