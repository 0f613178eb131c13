"""An n-gram language model for perplexity scoring, trained with Spark and memory-mapped by workers."""

from touchmark.llm.ngrams.counting import train_model
from touchmark.llm.ngrams.model import NgramModel, load_model
from touchmark.llm.ngrams.scoring import score_texts

__all__ = ["NgramModel", "load_model", "score_texts", "train_model"]
