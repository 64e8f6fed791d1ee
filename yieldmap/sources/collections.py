"""A document collection backed by any Spark connector."""

import os
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Keep microsecond precision, and give the corrupt-record column a name that cannot collide with a document field.
JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "columnNameOfCorruptRecord": f"_corrupt_{uuid.uuid4().hex}",
}


@dataclass(frozen=True)
class DocumentCollection:
    """A document collection defined by a connector's format name and options.

    ``secret_options`` maps an option to the environment variable that holds its value, so that
    credentials appear neither in code nor in this object.
    """

    format: str
    options: Mapping[str, str]
    secret_options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def json_folder(cls, path: str) -> "DocumentCollection":
        """Create a collection backed by a folder of JSON files, with microsecond timestamp precision."""
        return cls("json", {"path": path, **JSON_OPTIONS})

    def append(self, df: DataFrame) -> None:
        """Append one document per row, keeping existing documents."""
        df.write.format(self.format).options(**self._all_options()).mode(
            "append"
        ).save()

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return (
            spark.read.format(self.format)
            .options(**self._all_options())
            .schema(schema)
            .load()
        )

    @property
    def holds_json(self) -> bool:
        """Whether documents can also be appended and read as JSON strings in a ``value`` column."""
        return self.format == "json"

    def append_texts(self, json_df: DataFrame) -> None:
        replace(self, format="text").append(json_df)

    def read_texts(self, spark: SparkSession) -> DataFrame:
        return replace(self, format="text").read(
            spark, StructType().add("value", "string")
        )

    def _all_options(self) -> dict[str, str]:
        missing_vars = sorted(set(self.secret_options.values()) - set(os.environ))
        if missing_vars:
            raise KeyError(
                f"These environment variables are not set: {', '.join(missing_vars)}"
            )
        return {
            **self.options,
            **{
                option: os.environ[env_var]
                for option, env_var in self.secret_options.items()
            },
        }
