"""Where the vocabulary files of public tokenizers lie."""

from __future__ import annotations

import os


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, or else in the folder that TOKENIZER_DIR names.

    Executors open the same path, so each node needs the file there.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
