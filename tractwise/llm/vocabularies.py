"""Readers for the vocabulary files of public tokenizers.

Files are read on the driver and broadcast to the executors.
"""

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def get_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return Path(folder, name)


def read_bpe_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a byte-level BPE rank file (one base64 token and rank per line) into a dict."""
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
