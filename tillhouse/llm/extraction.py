"""Extract the main text of web pages using a graphical model over their DOM trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.batches import rebatch_by_text_size
from tillhouse.llm.columns import to_valid_utf8
from tillhouse.llm.dom import Forest
from tillhouse.llm.dom_features import extract_features
from tillhouse.llm.samples import bounded_sample
from tillhouse.llm.starter_pages import generate_synthetic_pages
from tillhouse.llm.tree_model import CONTENT, TreeModel
from tillhouse.toolkit.workers import ship_package_to_executors

BLOCK_SEPARATOR = "\n\n"


def extract_text(
    pages: DataFrame, model: TreeModel, threshold: float = 0.5
) -> DataFrame:
    """Extract the main text from each row's ``html``.

    Returns ``page_id``, ``url``, ``text``, ``n_chars`` and ``marginals``. ``text`` contains the
    blocks whose marginal probability of being content exceeds ``threshold``, in document order and
    separated by blank lines. Character references are decoded and whitespace within a block is
    collapsed. ``marginals`` holds the probability for every block, including dropped ones.

    Null or empty HTML produces empty text, and pages are parsed in full regardless of length or
    depth. Duplicate rows and null ids or URLs are passed through, other columns are ignored, and
    empty input produces empty output. No shuffle is needed.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, "html"):
            scored = content_marginals(model, batch["html"].to_pylist())
            texts = [
                BLOCK_SEPARATOR.join(text for text, p in page if p > threshold)
                for page in scored
            ]
            marginals = pa.array(
                [[p for _, p in page] for page in scored], pa.list_(pa.float32())
            )
            output_batch = batch.drop_columns("html").append_column(
                "text", pa.array(texts)
            )
            yield output_batch.append_column("marginals", marginals)

    ship_package_to_executors(pages.sparkSession)
    input_df = pages.select("page_id", "url", to_valid_utf8("html").alias("html"))
    schema = StructType(
        [
            *input_df.schema[:2],
            *StructType.fromDDL("text string, marginals array<float>"),
        ]
    )
    return input_df.mapInArrow(extract_partition, schema).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "marginals",
    )


def fit_extractor(
    labelled_pages: DataFrame, max_rows: int = 2_000, max_bytes: int = 32 << 20
) -> TreeModel:
    """Train an extraction model on pages with ``html`` and the expected main ``text``.

    Uses a hash-based sample of at most ``max_rows`` pages and ``max_bytes`` in total. Duplicates
    and rows with a null in either column are dropped. Falls back to the starter model if the
    sample is empty.
    """
    examples = labelled_pages.select("html", "text").dropna().distinct()
    row_bytes = F.octet_length("html") + F.octet_length("text")
    sample = bounded_sample(examples, row_bytes, max_rows, max_bytes).to_pylist()
    return (
        train([(page["html"], page["text"]) for page in sample])
        if sample
        else starter_model()
    )


@cache
def starter_model() -> TreeModel:
    """Return a default model for common layouts, trained in a few seconds on synthetic pages."""
    return train(generate_synthetic_pages())


def train(examples: Iterable[tuple[str, str]]) -> TreeModel:
    """Fit a model on (HTML, main text) pairs, labelling blocks in the main text as content."""
    forest, is_content = Forest(), []
    for html, main_text in examples:
        forest.add_page(html)
        main_blocks = {
            " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
        } - {""}
        is_content += [text in main_blocks for text in forest.texts[len(is_content) :]]
    return TreeModel.fit(extract_features(forest), np.array(is_content))


def content_marginals(
    model: TreeModel, pages: Sequence[str]
) -> list[list[tuple[str, float]]]:
    """Return a list of (text block, content probability) pairs for each page."""
    forest = Forest()
    for html in pages:
        forest.add_page(html)
    marginals = model.infer(extract_features(forest)).marginals
    scored: list[list[tuple[str, float]]] = []
    for parent, text, marginal in zip(
        forest.parents, forest.texts, marginals[:, CONTENT].tolist()
    ):
        if parent < 0:
            scored.append([])
        elif text:
            scored[-1].append((text, marginal))
    return scored
