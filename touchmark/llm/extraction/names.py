"""Parse hints from an element's tag, classes, id and role. Hints are model features, not classification rules.

The same word can refer to a page section (``sidebar``), an article state (``has-sidebar``) or a
topic (``side-effects``), so a hint also records how the word is used within the name.
"""

from __future__ import annotations

import re
from enum import IntEnum
from typing import NamedTuple

# Tags and name keywords that sites use for boilerplate. The ambiguous keywords are just as likely to
# appear in a topic name.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_COMMENT_WORD_RE = re.compile("comment(?!ar)[a-z]*|disqus|replies|reply|respond")
_BOILERPLATE_WORD_RE = re.compile(
    "(?:adsby|adsense|advert|breadcrumb|cookie|newsletter|sidebar|sponsor)[a-z]*|ads?|byline|complementary"
    "|contentinfo|cta|footer|gdpr|masthead|modal|nav|navbar|pager|pagination|paywall|popup|promo|signup|subscribe"
    "|teaser|toc|toolbar|topbar|widget"
)
_AMBIGUOUS_BOILERPLATE_WORDS = frozenset(
    "alert aside banner consent copyright dialog disclaimer discussion foot form hidden legal login menu meta "
    "navigation notice rail recommended related responses reviews search share sharing side social "
    "subscription tags trending".split()
)
# Boilerplate phrases whose individual words carry no signal, and phrases that mark screen-reader-only text.
_BOILERPLATE_PHRASE_RE = re.compile(
    r"\b(?:author-(?:bio|box|card|info)|prev-next|read-(?:more|next)|table-of-contents)\b"
)
_VISUALLY_HIDDEN_RE = re.compile(
    r"(?<!not-)\b(?:screen-reader|skip-link|sr-only|visually-?hidden)\b"
)
# Keywords for article content, for structure or position, and for state modifiers.
_CONTENT_WORDS = frozenset("article content entry main post prose story text".split())
_STRUCTURAL_WORDS = _CONTENT_WORDS | frozenset(
    "area articles bar block body bottom box buttons column container first inline inner item left links list page "
    "panel posts primary right second secondary section site slot top unit wrap wrapper".split()
)
_STATE_PREFIXES = frozenset(
    "cat category format has is layout no tag template topic with without".split()
)
_STATE_SUFFIXES = frozenset("allowed closed disabled enabled free off on open".split())
# Names of page-level wrappers.
_PAGE_NAMES = frozenset({"layout", "page"})

_NAMING_ATTRIBUTE_RE = re.compile(
    r"""(?<![\w-])(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Matches randomly generated tokens in a name, such as 4ad7, but not ad sizes such as ad300x250.
_GENERATED_TOKEN_RE = re.compile(
    r"(?<![^\W_])(?=[^\W_]*\d)(?:(?:[\da-f]{2}){2,}|[^\W_]*\d[^\W\d_x][^\W_]*)(?![^\W_])"
)
_WORD_RE = re.compile("[A-Z]?[a-z]{2,20}|[A-Z]{2,20}")
_HIDDEN_RE = re.compile(r"\shidden(?![\w-])|display\s*:\s*none", re.IGNORECASE)
_ATTRIBUTE_VALUE_RE = re.compile(
    r"""(?<!style)=\s*(?:"[^"]*"|'[^']*')""", re.IGNORECASE
)


class BoilerplateSignal(IntEnum):
    """Evidence that an element is boilerplate, ordered from weakest to strongest."""

    NONE = 0
    STATE = 1
    EVERYDAY_WORD_AMONG_OTHERS = 2
    EVERYDAY_WORD = 3
    WORD_AMONG_OTHERS = 4
    WORD = 5
    TAG = 6
    COMMENTS = 7
    HIDDEN = 8


class ElementHints(NamedTuple):
    """An element's strongest boilerplate signal (``frame``), its source (``made_by``), and its content hints.

    ``holds_article`` is set by a content tag, a content name with no boilerplate keyword, a page-level
    wrapper name, or a section whose id is an ambiguous keyword and therefore probably its topic.
    """

    frame: BoilerplateSignal = BoilerplateSignal.NONE
    made_by: str = "tag"
    is_content: bool = False
    holds_article: bool = False
    names: tuple[str, ...] = ()


def parse_hints(tag: str, attributes: str) -> ElementHints:
    """Parse hints from a start tag. A custom element's tag name is treated as a class."""
    attr_values = [
        *_NAMING_ATTRIBUTE_RE.findall(attributes),
        *[("class", tag)] * ("-" in tag),
    ]
    tokenized_names = [
        (attr.lower(), _words(name))
        for attr, value in attr_values
        for name in value.split()
    ]
    name_signals = [
        (_classify_name(words), "id" if attr == "id" else "class")
        for attr, words in tokenized_names
        if words
    ]
    is_hidden = _HIDDEN_RE.search(attributes) and _HIDDEN_RE.search(
        _ATTRIBUTE_VALUE_RE.sub("", attributes)
    )
    tag_signal = (
        BoilerplateSignal.HIDDEN
        if is_hidden
        else (
            BoilerplateSignal.TAG
            if tag in _BOILERPLATE_TAGS
            else BoilerplateSignal.NONE
        )
    )
    content_names = [
        words
        for words in [[tag], *(words for _, words in tokenized_names)]
        if _CONTENT_WORDS.intersection(words)
    ]
    names = tuple("-".join(words) for _, words in tokenized_names if words)
    signal, source = max([(tag_signal, "tag"), *name_signals])
    is_topic = (tag, source, signal) == (
        "section",
        "id",
        BoilerplateSignal.EVERYDAY_WORD,
    )
    holds_article = (
        is_topic
        or not all(map(_classify_name, content_names))
        or not _PAGE_NAMES.isdisjoint(names)
    )
    return ElementHints(signal, source, bool(content_names), holds_article, names)


def _words(name: str) -> list[str]:
    return [
        word.lower() for word in _WORD_RE.findall(_GENERATED_TOKEN_RE.sub("", name))
    ]


def _classify_name(words: list[str]) -> BoilerplateSignal:
    """Return the boilerplate signal for a tokenized name."""
    signals = [_classify_word(word) for word in words if word not in _STRUCTURAL_WORDS]
    if _VISUALLY_HIDDEN_RE.search(name := "-".join(words)):
        signals = [BoilerplateSignal.HIDDEN]
    elif _BOILERPLATE_PHRASE_RE.search(name):
        signals = [BoilerplateSignal.WORD]
    strongest = max(signals, default=BoilerplateSignal.NONE)
    if strongest and (words[0] in _STATE_PREFIXES or words[-1] in _STATE_SUFFIXES):
        return BoilerplateSignal.STATE
    if BoilerplateSignal.NONE in signals and strongest in (
        BoilerplateSignal.WORD,
        BoilerplateSignal.EVERYDAY_WORD,
    ):
        return BoilerplateSignal(strongest - 1)
    return strongest


def _classify_word(word: str) -> BoilerplateSignal:
    if word in _AMBIGUOUS_BOILERPLATE_WORDS:
        return BoilerplateSignal.EVERYDAY_WORD
    if _COMMENT_WORD_RE.fullmatch(word):
        return BoilerplateSignal.COMMENTS
    return (
        BoilerplateSignal.WORD
        if _BOILERPLATE_WORD_RE.fullmatch(word)
        else BoilerplateSignal.NONE
    )
