"""Save fitted classifiers of any model family and load them in a later Spark application."""

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hazecast.functions.readings import threshold_flag
from hazecast.models.encoding import FeatureEncoder
from hazecast.models.forest import Forest
from hazecast.models.lineup import ModelCandidate, RiskModel
from hazecast.models.logistic import LogisticModel
from hazecast.models.training import TrainingSettings
from hazecast.models.trees import TreeModel
from hazecast.operators.columns import constant_table
from hazecast.storage.output import OutputFolder


@dataclass(frozen=True)
class SavedModel:
    """A fitted model with its candidate configuration and alert threshold."""

    candidate: ModelCandidate
    model: RiskModel
    threshold: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the high-risk probability ``prob`` and a ``pred`` flag for whether it meets the threshold."""
        return self.model.score(df).withColumn(
            "pred", threshold_flag("prob", self.threshold)
        )


class ModelStore:
    """Stores models under an output folder's ``models/``, with their medians, category levels and settings."""

    def __init__(self, output: OutputFolder) -> None:
        self._folder = output.subfolder("models")

    def save(self, saved_model: SavedModel) -> None:
        """Overwrite the model with the same family and weighting. The table commit publishes its files atomically."""
        metadata = {
            "candidate": asdict(saved_model.candidate),
            "threshold": saved_model.threshold,
        }
        table = self._folder.table(saved_model.candidate.key)
        if isinstance(saved_model.model, TreeModel):
            metadata["trees"] = f"trees-{uuid.uuid4().hex}"
            trees_df = self._folder.spark.createDataFrame(
                saved_model.model.fitted.to_arrow()
            )
            trees_df.write.parquet(str(table.path / metadata["trees"]))
            model_df = saved_model.model.encoder.to_table()
        else:
            model_df = saved_model.model.to_table()
        table.replace(model_df, stamp=json.dumps(metadata))

    def mark_best(self, candidate: ModelCandidate) -> None:
        """Record which saved model ``load`` returns by default."""
        self._folder.save(
            "best", constant_table(self._folder.spark, lit(candidate.key).alias("key"))
        )

    def load(self, key: str | None = None) -> SavedModel:
        """Load the model with the given ``ModelCandidate.key``, defaulting to the one marked best."""
        table = self._folder.table(key or self._folder.read("best").first().key)
        model_df = table.read()
        metadata = json.loads(table.last_commit().stamp)
        config = metadata["candidate"]
        candidate = ModelCandidate(
            config["family"], config["balanced"], TrainingSettings(**config["settings"])
        )
        if "trees" in metadata:
            encoder = FeatureEncoder.from_table(model_df)
            trees_df = self._folder.spark.read.parquet(
                str(table.path / metadata["trees"])
            )
            model = TreeModel(
                encoder, Forest.from_arrow(trees_df.toArrow(), encoder.n_features)
            )
        else:
            model = LogisticModel.from_table(model_df)
        return SavedModel(candidate, model, metadata["threshold"])
