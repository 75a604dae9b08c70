"""Ready-made queries over a folder of tables (`documents`, `pages`, `embeddings`,
`benchmark`, `labels`), each `<name>.parquet`. Tokenizer files are looked up in the folder
that the environment variable TOKENIZER_DIR names."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from stratus.llm.alignment import aligned_tokens, link_support, token_pairs
from stratus.llm.byte_pairs import token_bytes, token_ids
from stratus.llm.decontamination import benchmark_leaks
from stratus.llm.exact_search import largest_products
from stratus.llm.importance import draw
from stratus.llm.language import language, learn_languages
from stratus.llm.near_duplicates import near_duplicates
from stratus.llm.packing import pack
from stratus.llm.page_text import page_text
from stratus.llm.quality import learn_quality, quality_score
from stratus.llm.sharding import shard
from stratus.llm.storage import stored
from stratus.llm.token_counts import token_counts
from stratus.llm.url_rules import BLOCKED_HOST_WORDS, host_word_rule, judge_urls, path_rule
from stratus.plans.warehouse import fresh_dir


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
