"""Save and load models, so that one trained model can score many corpora across sessions."""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from meterline.llm.ngrams.blocks import read_blocks, store
from meterline.llm.ngrams.counting import FrequencySpectrum
from meterline.llm.ngrams.layout import ShardLayout
from meterline.llm.ngrams.model import BackoffModel, estimate_tables
from meterline.sources import files


def save_model(model: BackoffModel, path: str) -> None:
    """Atomically write a model to a new directory."""
    spark, layout_fields = model.tables.sparkSession, dict(vars(model.layout))
    code_book = pa.table(list(layout_fields.pop("code_book").value), ["word", "code"])
    metadata = dict(
        layout=layout_fields,
        spectrum=vars(model.spectrum),
        unknown=model.unknown_probability,
    )
    with files.staged_folder(spark, path) as staging_dir:
        store(estimate_tables(model), f"{staging_dir}/tables")
        spark.createDataFrame(code_book).write.parquet(f"{staging_dir}/code-book")
        files.write_text(
            spark,
            f"{staging_dir}/model.json",
            json.dumps(metadata, default=np.ndarray.tolist),
        )


def load_model(spark: SparkSession, path: str) -> BackoffModel:
    metadata = json.loads(
        files.read_text(spark, f"{path}/model.json"), object_hook=_lists_as_arrays
    )
    code_table = spark.read.parquet(f"{path}/code-book").toArrow().sort_by("word")
    code_book = spark.sparkContext.broadcast(
        (code_table["word"].to_numpy(), code_table["code"].to_numpy())
    )
    return BackoffModel(
        ShardLayout(code_book=code_book, **metadata["layout"]),
        read_blocks(spark, f"{path}/tables"),
        FrequencySpectrum(**metadata["spectrum"]),
        metadata["unknown"],
    )


def _lists_as_arrays(fields: dict) -> dict:
    return {
        name: np.array(value) if isinstance(value, list) else value
        for name, value in fields.items()
    }
