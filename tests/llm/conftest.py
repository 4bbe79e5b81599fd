import pytest
from tokenizers import Tokenizer

from hantally.llm.vocabularies import BYTE_BPE_FILENAME, read_vocabulary
from tests.compare import read_rows


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    return sorted(read_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"])


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a full text into reference token IDs with the `tokenizers` library."""
    tokenizer = Tokenizer.from_buffer(read_vocabulary(None, BYTE_BPE_FILENAME))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
