"""Configuration for the preparation stages. Values are validated on construction, before any job runs."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, is_dataclass
from typing import Any, TypeVar

PROMPT_MODES = ("concat", "template", "id_prefix")
PADDING_MODES = ("max_length", "longest", "none")
SPLIT_MODES = ("by_prompt", "by_group", "time")
SPLIT_BALANCES = ("keys", "rows")

# Scores in the default rubric range from 0 to 4.
NUM_LABELS = 5

Config = TypeVar("Config")


def require_choice(setting: str, value: str, choices: Collection[str]) -> None:
    """Raise ``ValueError`` unless ``value`` is one of ``choices``."""
    if value not in choices:
        raise ValueError(
            f"Unknown {setting} {value!r}; choose one of {', '.join(choices)}"
        )


def restore(config_cls: type[Config], config_dict: Mapping[str, Any]) -> Config:
    """Deserialize a config, including nested configs, from the output of ``dataclasses.asdict``."""
    defaults = vars(config_cls())
    nested_types = {
        name: type(defaults[name])
        for name in config_dict
        if is_dataclass(defaults[name])
    }
    return config_cls(
        **{
            **config_dict,
            **{
                name: restore(nested_cls, config_dict[name])
                for name, nested_cls in nested_types.items()
            },
        }
    )


@dataclass(frozen=True)
class QualityConfig:
    """Required columns and the thresholds for flagging a response for review."""

    required_cols: tuple[str, ...] = ("response_id", "prompt_id", "response_text")
    min_words: int = 5
    max_chars_outlier: int = 1500
    punct_ratio_thresh: float = 0.6
    repeated_char_run: int = 20

    def __post_init__(self) -> None:
        if self.repeated_char_run < 1:
            raise ValueError("repeated_char_run must be at least 1")


@dataclass(frozen=True)
class PromptConfig:
    """Settings for concatenating a prompt and a response into one model input."""

    mode: str = "concat"
    sep: str = " [SEP] "
    prompt_prefix: str = "PROMPT: "
    response_prefix: str = "RESPONSE: "
    include_prompt_text: bool = True

    def __post_init__(self) -> None:
        require_choice("prompt mode", self.mode, PROMPT_MODES)


@dataclass(frozen=True)
class TokenizerConfig:
    """Vocabulary, special token ids, padding and truncation settings.

    ``vocabulary`` is the path to a ``tokenizer.json``; ``None`` selects the installed byte-level BPE vocabulary,
    which the default ids refer to. Set ``bos_id`` or ``eos_id`` to ``None`` to omit that special token.
    """

    vocabulary: str | None = None
    bos_id: int | None = 50256
    eos_id: int | None = 50256
    pad_id: int = 0
    max_length: int = 256
    padding: str = "max_length"
    truncation: bool = True
    token_type_ids: bool = False

    def __post_init__(self) -> None:
        require_choice("padding mode", self.padding, PADDING_MODES)
        if self.max_length < max(self.marker_count, 1):
            raise ValueError(
                f"max_length {self.max_length} leaves no room for a sequence"
            )

    @property
    def marker_count(self) -> int:
        return (self.bos_id is not None) + (self.eos_id is not None)


@dataclass(frozen=True)
class ChunkConfig:
    """Sliding-window chunking settings. A ``stride`` below ``chunk_size`` overlaps chunks; one above skips tokens."""

    chunk_size: int = 256
    stride: int = 256
    pad_to_chunk: bool = True
    pad_token_id: int = 1

    def __post_init__(self) -> None:
        if min(self.chunk_size, self.stride) < 1:
            raise ValueError("chunk_size and stride must be at least 1")


@dataclass(frozen=True)
class SplitConfig:
    """Train/val/test split settings. ``order_col`` breaks ties between equal timestamps.

    When splitting by prompt or group, ``balance`` sets whether sizes are fractions of distinct ``keys`` or of ``rows``.
    """

    mode: str = "by_prompt"
    test_size: float = 0.15
    val_size: float = 0.15
    seed: int = 42
    prompt_col: str = "prompt_id"
    group_col: str = "student_id"
    time_col: str = "created_ts"
    order_col: str = "ingest_seq"
    balance: str = "keys"

    def __post_init__(self) -> None:
        require_choice("split mode", self.mode, SPLIT_MODES)
        require_choice("split balance", self.balance, SPLIT_BALANCES)
        fractions = (self.test_size, self.val_size)
        if not (min(fractions) > 0 and sum(fractions) < 0.9):
            raise ValueError(
                f"The test and val shares must be positive and sum to less than 0.9, got {fractions}"
            )


@dataclass(frozen=True)
class PrepareConfig:
    """Settings for a preparation run. By default, the prompt id replaces the prompt text and chunking is disabled.

    Enabling ``digests`` costs one extra pass over the output, but makes later comparisons with this run cheap.
    """

    quality: QualityConfig = QualityConfig()
    prompt: PromptConfig = PromptConfig(include_prompt_text=False)
    tokenizer: TokenizerConfig | None = TokenizerConfig()
    chunks: ChunkConfig | None = None
    split: SplitConfig = SplitConfig()
    digests: bool = False

    def __post_init__(self) -> None:
        if self.chunks and not self.tokenizer:
            raise ValueError("Chunking needs a tokenizer")
