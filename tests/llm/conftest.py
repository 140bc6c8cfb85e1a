import pytest
from tokenizers import Tokenizer

from erario.llm.queries import TOKENIZER
from erario.llm.workers import resolve_tokenizer_path


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions: with tiny corpora and many stages, more tasks only add overhead."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="session")
def library_ids():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
