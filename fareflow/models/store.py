"""Fitted fare models as loadable units, and the model store keyed by name.

A model is a Spark ``PipelineModel`` whose first stage applies the training
scaler, so scaler and model are saved, loaded and applied together. Next to
it the store keeps a one-row metadata table (feature list, target, split
sizes, metrics) and a run registry that is only ever appended to.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.config import FEATURE_COLUMNS, TARGET_COLUMN
from fareflow.models.prepare import double_literal

METADATA_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("target_column", T.StringType()),
        T.StructField("feature_columns", T.ArrayType(T.StringType())),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("train_mae", T.DoubleType()),
        T.StructField("train_rmse", T.DoubleType()),
        T.StructField("train_r2", T.DoubleType()),
        T.StructField("test_mae", T.DoubleType()),
        T.StructField("test_rmse", T.DoubleType()),
        T.StructField("test_r2", T.DoubleType()),
    ]
)

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("train_mae", T.DoubleType()),
        T.StructField("train_rmse", T.DoubleType()),
        T.StructField("train_r2", T.DoubleType()),
        T.StructField("test_mae", T.DoubleType()),
        T.StructField("test_rmse", T.DoubleType()),
        T.StructField("test_r2", T.DoubleType()),
    ]
)


class ModelNotFoundError(FileNotFoundError):
    """No stored model has the requested name."""

    def __init__(self, name: str, where: str):
        super().__init__(f"model not found: {name!r} (store {where})")
        self.model_name = name


@dataclass
class FareModel:
    """A fitted model mapping the raw features to a fare, with its test errors."""

    name: str
    pipeline: PipelineModel
    feature_columns: tuple[str, ...] = FEATURE_COLUMNS
    test_mae: float | None = None
    test_rmse: float | None = None

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """``df`` plus ``output``; null for rows with any null feature, never an error.

        The pipeline's first stage reads missing features as 0 so that the
        vector assembler never sees a null; those rows' predictions are then
        nulled.
        """
        complete = None
        for c in self.feature_columns:
            ok = F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
            complete = ok if complete is None else (complete & ok)
        keep = df.columns
        flagged = df.withColumn("_complete", complete)
        scored = self.pipeline.transform(flagged)
        return scored.select(
            *[F.col(f"`{c}`") for c in keep],
            F.when(F.col("_complete"), F.col("prediction")).alias(output),
        )


def scaler_stage(means: Sequence[float], scales: Sequence[float], columns=FEATURE_COLUMNS) -> SQLTransformer:
    """Adds ``z_<feature>`` = (feature - mean) / scale, reading a missing feature as 0."""
    terms = ", ".join(
        f"(coalesce(CAST(`{c}` AS DOUBLE), 0D) - {double_literal(m)}) / {double_literal(s)} AS `z_{c}`"
        for c, m, s in zip(columns, means, scales)
    )
    return SQLTransformer(statement=f"SELECT *, {terms} FROM __THIS__")


def linear_stage(intercept: float, weights: Sequence[float], inputs: Sequence[str]) -> SQLTransformer:
    """Adds ``prediction`` = intercept + sum w_j x_j over ``inputs``."""
    terms = " + ".join(f"{double_literal(w)} * `{c}`" for c, w in zip(inputs, weights))
    expr = double_literal(intercept) + (f" + {terms}" if terms else "")
    return SQLTransformer(statement=f"SELECT *, {expr} AS prediction FROM __THIS__")


def linear_terms_model(
    name: str,
    intercept: float,
    weights: dict[str, float],
    test_mae: float | None = None,
    test_rmse: float | None = None,
    feature_columns: Sequence[str] = FEATURE_COLUMNS,
) -> FareModel:
    """A linear model on the raw features from explicit coefficients (unscaled).

    Features without a weight get 0. Useful for hand-set pricing rules and
    for models fitted elsewhere.
    """
    ws = [float(weights.get(c, 0.0)) for c in feature_columns]
    fill = SQLTransformer(
        statement="SELECT *, "
        + ", ".join(f"coalesce(CAST(`{c}` AS DOUBLE), 0D) AS `x_{c}`" for c in feature_columns)
        + " FROM __THIS__"
    )
    stage = linear_stage(intercept, ws, [f"x_{c}" for c in feature_columns])
    return FareModel(name, PipelineModel([fill, stage]), tuple(feature_columns), test_mae, test_rmse)


def _slug(name: str) -> str:
    """A folder name that no other model name has: all but a-z and 0-9 becomes ``_<code>_``."""
    return "model-" + re.sub(r"[^a-z0-9]", lambda m: f"_{ord(m[0]):x}_", name)


def _file_system(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    files, jpath = _file_system(spark, path)
    return files.exists(jpath)


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the visible files in ``folder``; none if it does not exist."""
    files, jpath = _file_system(spark, folder)
    found = [f.getPath().getName() for f in files.listStatus(jpath)] if files.exists(jpath) else []
    return [n for n in found if n[0] not in "._"]


def _create_file(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if another job has created it before."""
    files, jpath = _file_system(spark, path)
    return files.createNewFile(jpath)


@dataclass
class StagedModel:
    """A model written to the store that nothing loads by name yet."""

    folder: str
    model: FareModel


def stage_model(spark: SparkSession, store_dir: str, model: FareModel) -> StagedModel:
    """Write ``model`` next to any earlier version of its name, and load what was written.

    An earlier version stays in use until ``publish_model`` names the new one.
    """
    folder = f"{store_dir}/{_slug(model.name)}/version-{uuid.uuid4().hex}"
    model.pipeline.write().save(f"{folder}/pipeline")
    return StagedModel(folder, replace(model, pipeline=PipelineModel.load(f"{folder}/pipeline")))


def publish_model(spark: SparkSession, staged: StagedModel, metadata: dict) -> None:
    """Write the metadata of a staged model and make it the one that its name loads.

    ``own_metrics`` may hold further numbers by name, such as those of a caller's evaluator.
    """
    row = {f.name: metadata.get(f.name) for f in METADATA_SCHEMA.fields}
    row["model_name"] = staged.model.name
    row["target_column"] = row["target_column"] or TARGET_COLUMN
    row["feature_columns"] = list(row["feature_columns"] or staged.model.feature_columns)
    row["own_metrics"] = metadata.get("own_metrics", {})
    schema = T.StructType([*METADATA_SCHEMA.fields, T.StructField("own_metrics", T.MapType(T.StringType(), T.DoubleType()))])
    spark.createDataFrame([row], schema).coalesce(1).write.parquet(f"{staged.folder}/metadata")
    base, _, version = staged.folder.rpartition("/")
    # One new, empty file makes the switch. Its number is above those of all earlier versions.
    number = max((int(n.split("-")[0]) for n in _names(spark, f"{base}/in-use")), default=0) + 1
    _create_file(spark, f"{base}/in-use/{number}-{version}")


def save_model(spark: SparkSession, store_dir: str, model: FareModel, metadata: dict) -> None:
    """Store ``model`` and its metadata under its name, replacing an earlier one as a whole."""
    publish_model(spark, stage_model(spark, store_dir, model), metadata)


def _stored_at(spark: SparkSession, store_dir: str, name: str) -> str:
    """The folder of the version of ``name`` that is in use; ``ModelNotFoundError`` if there is none."""
    base = f"{store_dir}/{_slug(name)}"
    found = _names(spark, f"{base}/in-use")
    if not found:
        raise ModelNotFoundError(name, store_dir)
    return f"{base}/{max(found, key=lambda n: (int(n.split('-')[0]), n)).partition('-')[2]}"


def read_metadata(spark: SparkSession, store_dir: str, name: str) -> dict:
    """The stored metadata of ``name`` as a dict; ``ModelNotFoundError`` if absent."""
    return spark.read.parquet(f"{_stored_at(spark, store_dir, name)}/metadata").first().asDict()


def load_model(spark: SparkSession, store_dir: str, name: str) -> FareModel:
    """Load the model stored as ``name``; ``ModelNotFoundError`` names a missing one."""
    folder = _stored_at(spark, store_dir, name)
    meta = spark.read.parquet(f"{folder}/metadata").first()
    return FareModel(meta["model_name"], PipelineModel.load(f"{folder}/pipeline"), tuple(meta["feature_columns"]), meta["test_mae"], meta["test_rmse"])


def stored_metadata(spark: SparkSession, store_dir: str, names: Sequence[str]) -> DataFrame:
    """Metadata rows of the named stored models."""
    paths = [f"{_stored_at(spark, store_dir, n)}/metadata" for n in names]
    return spark.read.schema(METADATA_SCHEMA).parquet(*paths)


def record_run(
    spark: SparkSession,
    registry_dir: str,
    base_runs: DataFrame | None,
    model_name: str,
    status: str,
    metrics: dict,
) -> int:
    """Append one run to the registry with the next run id; return that id.

    Each run has a folder of its own, so jobs that record at once keep both
    runs. A job claims its id by creating a file named after it, which succeeds
    for one job only.
    """
    existing = [base_runs] if base_runs is not None else []
    if _exists(spark, registry_dir):
        existing.append(spark.read.schema(RUN_SCHEMA).parquet(registry_dir))
    last = 0
    for df in existing:
        v = df.agg(F.max("run_id")).first()[0]
        if v is not None:
            last = max(last, int(v))
    run_id = last + 1
    while not _create_file(spark, f"{registry_dir}-ids/{run_id}"):
        run_id += 1
    row = {f.name: metrics.get(f.name) for f in RUN_SCHEMA.fields}
    row.update(run_id=run_id, model_name=model_name, status=status)
    spark.createDataFrame([row], RUN_SCHEMA).withColumn("trained_at", F.current_timestamp()).write.mode(
        "overwrite"
    ).parquet(f"{registry_dir}/segment={run_id}-{uuid.uuid4().hex[:12]}")
    return run_id
