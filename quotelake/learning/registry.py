"""Model registry that persists trained models in a database for later scoring jobs."""

from __future__ import annotations

from pyspark.ml.util import MLWritable

from quotelake.sources.database import Database


def store_model(database: Database, name: str, model: MLWritable) -> None:
    """Save a new version of a model. It becomes the current version only after the write completes."""
    version = 1 + max(map(int, database.folder.names(f"_models/{name}")), default=0)
    model.write().save(database.folder / f"_models/{name}/{version}")
    database.publish(marks={f"model:{name}": version})


def model_path(database: Database, name: str) -> str:
    """Return the path of a model's current version, to pass to the model class's ``load`` method."""
    version = database.mark(f"model:{name}")
    if not version:
        raise LookupError(
            f"no model named {name} is stored in {database.folder.location}"
        )
    return database.folder / f"_models/{name}/{version}"
