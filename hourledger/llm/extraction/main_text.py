"""Separate a page's main text from boilerplate using shallow features of its text blocks.

Following Kohlschütter, Fankhauser and Nejdl (2010), a decision tree uses the word count and link
density of each block and its two neighbours. It also uses page layout features, since an advert or
a user comment can look exactly like a paragraph. No single feature is decisive. HTML parsing runs
in Python; classification and text assembly are SQL expressions over each page's array of blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourledger.llm.extraction.examples import generate_labelled_pages
from hourledger.llm.extraction.places import BLOCKS_TYPE, COUNT_FIELDS, flatten_pages
from hourledger.llm.extraction.tree import Tree, fit_tree, predict
from hourledger.llm.words import text_or_empty


def extract_main_text(pages_df: DataFrame, classifier: Tree | None = None) -> DataFrame:
    """Extract the main text from each row of ``pages_df(page_id, url, html)``.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. The text is the article's blocks in page
    order, one per line, with character references decoded and whitespace collapsed. If no
    ``classifier`` is given, one is trained on the built-in examples.

    Null or empty HTML, or a page without an article, yields an empty text. Pages are parsed in
    full, however long or malformed. Each input row produces one output row, including duplicates
    and rows with a null id or url. Other columns are ignored, and an empty input yields no rows.
    """
    if classifier is None:
        classifier = train_block_classifier(
            pages_df.sparkSession.createDataFrame(generate_labelled_pages())
        )

    main_blocks = F.filter(
        "blocks", lambda _, block_idx: predict(classifier, _block_features(block_idx))
    )
    text = F.array_join(main_blocks["text"], "\n")
    extracted_df = _parse_blocks(pages_df, "page_id", "url").select(
        "page_id", "url", text.alias("text")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def train_block_classifier(
    labelled_df: DataFrame, max_depth: int = 12, max_examples: int = 100_000
) -> Tree:
    """Fit a decision tree on the pages in ``labelled_df(html, text)``.

    A block is labelled as main content if it equals a line of ``text``. At most ``max_examples``
    blocks, sampled by hash, are collected to the driver for training.
    """
    examples = (
        build_block_examples(labelled_df)
        .orderBy("lot")
        .limit(max_examples)
        .drop("lot")
        .toArrow()
    )
    features = {name: examples[name].to_numpy() for name in examples.column_names}
    labels = features.pop("is_main")
    return fit_tree(features, labels, max_depth)


def build_block_examples(labelled_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one training example per block.

    Each row has the ``passthrough_cols``, a sampling hash ``lot``, the ``is_main`` label and the
    block's features.
    """

    def build_example(block: Column, block_idx: Column) -> Column:
        features = [
            value.alias(name) for name, value in _block_features(block_idx).items()
        ]
        is_main = F.array_contains(F.split(text_or_empty(), "\n"), block["text"])
        return F.struct(
            F.xxhash64(block, block_idx).alias("lot"),
            is_main.alias("is_main"),
            *features,
        )

    parsed_df = _parse_blocks(labelled_df, "text", *passthrough_cols)
    return parsed_df.select(
        *passthrough_cols, F.inline(F.transform("blocks", build_example))
    )


def _parse_blocks(pages_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    fields = [
        f"{name} {dtype}" for name, dtype in pages_df.select(*passthrough_cols).dtypes
    ]
    schema = ", ".join([*fields, f"blocks {BLOCKS_TYPE}"])
    html = text_or_empty("html").alias("html")
    return pages_df.select(*passthrough_cols, html).mapInArrow(flatten_pages, schema)


def _block_features(block_idx: Column) -> dict[str, Column]:
    """Return the features of the block at ``block_idx``. A missing neighbour has zero words."""
    features = {}
    for prefix, offset in (("", 0), ("previous_", -1), ("next_", 1)):
        block = F.get("blocks", block_idx + offset)
        link_density = block["link_words"] / block["words"]
        features[f"{prefix}link_density"] = F.coalesce(link_density, F.lit(0.0))
        features[f"{prefix}words"] = F.coalesce(block["words"], F.lit(0))
    layout_fields = [
        name for name in COUNT_FIELDS if name not in ("words", "link_words")
    ]
    return features | {name: F.get("blocks", block_idx)[name] for name in layout_fields}
