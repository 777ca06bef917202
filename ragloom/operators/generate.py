"""Answer generation: run a pluggable generator over Arrow batches of prompts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from ragloom.operators.embed import spread
from ragloom.operators.models import DigestGenerator, Generator, checked_answers
from ragloom.sources.shipping import ship_package


def generate(df: DataFrame, generator: Generator | None = None, prompt_col: str = "prompt", out_col: str = "answer") -> DataFrame:
    """Append one completion per prompt, generated in batches of ``generator.batch_size``.

    A batch answered with a different number of completions fails the task.
    """
    ship_package(df.sparkSession)
    generator = generator or DigestGenerator()
    schema = StructType(list(df.schema.fields) + [StructField(out_col, StringType(), True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        generator.open()
        step = max(1, int(generator.batch_size))
        for batch in batches:
            # Prompts are long, so only those that are asked at once become Python strings.
            for part in (batch.slice(at, step) for at in range(0, batch.num_rows, step)):
                answers = checked_answers(generator, [prompt or "" for prompt in part[prompt_col].to_pylist()])
                yield part.append_column(out_col, pa.array(answers, pa.string()))

    return spread(df).mapInArrow(run, schema)
