"""A bounded sample of labelled texts to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 20


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (``id``, ``text``, ``label``) for about ``max_rows`` labelled texts at most.

    Which rows are taken depends on a hash of their id alone. The label is 0 or
    1; null labels and ids are left out, and of repeated ids the larger label
    counts. The sample of ids is bounded by ``max_rows``, so it is broadcast
    and the texts stay where they are.
    """
    known = (labels.select(F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("int").alias("label"))
             .where("id is not null and label is not null").groupBy("id").agg(F.max("label").alias("label")))
    share = min(1.0, max_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(_PARTS)) < int(share * _PARTS))
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "id"))
