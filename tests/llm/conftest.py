import os
from pathlib import Path

import pytest

pytest.register_assert_rewrite("tests.llm.corpora")


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR doesn't name the folder of the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])
