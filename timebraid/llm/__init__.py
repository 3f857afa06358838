"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package."""

from timebraid.llm.bpe import bpe_decode, bpe_encode, bpe_round_trip
from timebraid.llm.classifier import (
    SubwordClassifier,
    Training,
    fit_classifier,
    score_documents,
)
from timebraid.llm.decontamination import find_contamination
from timebraid.llm.extraction import extract_main_text, infer_wrappers
from timebraid.llm.language import (
    LanguageFilter,
    fit_language_filter,
    identify_languages,
)
from timebraid.llm.near_duplicates import (
    ChosenPaths,
    drop_near_duplicates,
    near_duplicate_groups,
)
from timebraid.llm.quality_rules import (
    DecisionList,
    apply_quality_rules,
    fit_quality_rules,
)
from timebraid.llm.secret_scan import find_secrets, redact_secrets
from timebraid.llm.token_store import TokenStore, write_token_store
from timebraid.llm.url_filter import filter_captures, validity_intervals

__all__ = [
    "ChosenPaths",
    "DecisionList",
    "LanguageFilter",
    "SubwordClassifier",
    "TokenStore",
    "Training",
    "apply_quality_rules",
    "bpe_decode",
    "bpe_encode",
    "bpe_round_trip",
    "drop_near_duplicates",
    "extract_main_text",
    "filter_captures",
    "find_contamination",
    "find_secrets",
    "fit_classifier",
    "fit_language_filter",
    "fit_quality_rules",
    "identify_languages",
    "infer_wrappers",
    "near_duplicate_groups",
    "redact_secrets",
    "score_documents",
    "validity_intervals",
    "write_token_store",
]
