"""Main-text extraction from HTML with a conditional random field over the page's leaf blocks."""

from touchmark.llm.extraction.crf import Crf
from touchmark.llm.extraction.layouts import labelled_pages
from touchmark.llm.extraction.pages import extract_main_text, train_extractor

__all__ = ["Crf", "extract_main_text", "labelled_pages", "train_extractor"]
