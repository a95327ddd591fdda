import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")
