"""End-to-end pipeline, from vendor API responses to the validated fact table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from quotelake.ingest.bronze import load_bronze, read_stored_payloads
from quotelake.ingest.responses import land_responses
from quotelake.plans.build import ModelResult, build_warehouse, is_lenient
from quotelake.sources.database import Database
from quotelake.sources.raw_folder import read_raw_folder

log = logging.getLogger(__name__)


def refresh_warehouse(
    responses: DataFrame,
    raw_folder: str,
    bronze: Database,
    target: Database,
    listed_files: DataFrame | None = None,
) -> dict[str, ModelResult]:
    """Land the responses, append the raw folder to bronze, and build and check the models.

    ``listed_files`` holds additional raw files stored as table rows; a landed file overrides a listed file with the
    same path. An interrupted run is safe to rerun: landing is idempotent, table updates are atomic, and the models
    deduplicate any repeated rows appended to bronze.
    """
    log.info("Files landed: %d", land_responses(responses, raw_folder, bronze))
    files = read_raw_folder(bronze.spark, raw_folder)
    if listed_files is not None:
        files = listed_files.join(files.select("path"), "path", "anti").unionByName(
            files
        )
    log.info("Rows loaded: %s", load_bronze(bronze, files))
    return build_warehouse(
        read_stored_payloads(bronze), target, lenient=is_lenient(target)
    )
