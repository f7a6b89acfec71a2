"""Fixtures for the corpus tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel, PreTokenizer, Whitespace

from panelkeeper.llm import tables
from panelkeeper.llm.tokens import DEFAULT_VOCABULARY


@pytest.fixture(scope="session")
def tokenizer_dir(tmp_path_factory: pytest.TempPathFactory) -> Iterator[Path]:
    """Yield ``$TOKENIZER_DIR``. If unset, temporarily point it at two tiny synthetic tokenizers."""
    with pytest.MonkeyPatch.context() as patch:
        if "TOKENIZER_DIR" not in os.environ:
            tmp_dir = tmp_path_factory.mktemp("tokenizers")
            _write_tokenizer(
                tmp_dir / DEFAULT_VOCABULARY, ByteLevel(add_prefix_space=False)
            )
            _write_tokenizer(tmp_dir / "word_bpe_49k.json", Whitespace())
            patch.setenv("TOKENIZER_DIR", str(tmp_dir))
        yield Path(os.environ["TOKENIZER_DIR"])


def _write_tokenizer(path: Path, pre_tokenizer: PreTokenizer) -> None:
    merges = [("t", "h"), ("e", "r"), ("a", "b"), ("th", "er"), ("Ġ", "th"), ("Ġ", "Ġ")]
    tokens = [*sorted(ByteLevel.alphabet()), *map("".join, merges)]
    tokenizer = Tokenizer(
        BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizer
    tokenizer.add_special_tokens(["<|endoftext|>"])
    tokenizer.save(str(path))


@pytest.fixture(scope="session")
def encode(tokenizer_dir: Path) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls the tokenizer directly on the full text."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def as_if_large(monkeypatch: pytest.MonkeyPatch) -> Callable[[], None]:
    """Return a function that disables broadcasting and salts keys with only a few rows."""

    def lower_thresholds() -> None:
        monkeypatch.setattr(tables, "BROADCAST_ROWS", -1)
        monkeypatch.setattr(tables, "ROWS_PER_SALT", 3)

    return lower_thresholds
