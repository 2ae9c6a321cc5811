"""Score how strongly an element's class or id indicates boilerplate, from 0 (no penalty) to ``PLAIN``.

Names are only a heuristic: "sidebar" is almost certainly boilerplate, "content-sidebar-wrap" is less certain, and
"side-effects" is most likely a topic. The penalty is therefore higher if the matched keyword has no everyday meaning,
and if all other tokens are layout terms. Two ambiguous tokens, as in "cookie-banner", reinforce each other.
"""

import re
from functools import lru_cache

MILD, STRONG, PLAIN = 1, 3, 4

# Keywords for adverts, comments and other boilerplate. These rarely name a topic.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement adverts sponsored".split()
)
COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())
BOILERPLATE_WORDS = (ADVERT_WORDS | COMMENT_WORDS).union(
    "aside breadcrumb breadcrumbs footer header masthead nav navbar newsletter pager pagination popup promo sidebar "
    "signup toolbar topbar".split()
)
# Boilerplate keywords that also appear in topics or in generic container names.
AMBIGUOUS_WORDS = frozenset(
    "advertising banner consent cookie cookies copyright disclaimer discussion foot gdpr login menu modal navigation "
    "notice recommended related share sharing side social sponsor subscribe tags widget".split()
)
# Neutral words that only describe an element's position or container type.
LAYOUT_WORDS = frozenset(
    "area article articles bar block blog body bottom box button buttons col column container entry icons inner item "
    "items left links list main media outer page panel post posts primary reader right section site slot stories "
    "thread top user wrap wrapper".split()
)

_KNOWN_WORDS = BOILERPLATE_WORDS | AMBIGUOUS_WORDS | LAYOUT_WORDS
_MAX_WORD_LENGTH = max(map(len, _KNOWN_WORDS))
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifiers such as "has-sidebar", "category-social" or "ad-free" describe an element's contents, not its role.
_MODIFIER_PATTERN = re.compile(
    r"(?<![a-z])((has|with|without|no|category|tag|topic)[-_]\S*|[a-z]++[-_](free|enabled|disabled|allowed)\b)"
)


def tokenize_names(names: str) -> set[str]:
    """Return the lowercase tokens in ``names``, splitting compounds of two known words such as "commentlist"."""
    return {
        token
        for word in _WORD_PATTERN.findall(_MODIFIER_PATTERN.sub("", names))
        for token in _split_compound(word.lower())
    }


@lru_cache(maxsize=4096)
def doubt_about(names: str) -> int:
    """Return the highest boilerplate penalty among the whitespace-separated ``names``."""
    return max(
        (_boilerplate_penalty(tokenize_names(name)) for name in names.split()),
        default=0,
    )


def label_to_boilerplate_name(label: str) -> str:
    """Convert a label such as "3 Comments" to a hyphenated name, or return "" unless it is clearly boilerplate."""
    name = "-".join(label.split())
    return name if doubt_about(name) == PLAIN else ""


def _boilerplate_penalty(tokens: set[str]) -> int:
    n_ambiguous = len(tokens & AMBIGUOUS_WORDS)
    is_all_known = tokens <= _KNOWN_WORDS
    if tokens & BOILERPLATE_WORDS:
        return PLAIN if is_all_known else STRONG
    return min(MILD + is_all_known * n_ambiguous, STRONG) if n_ambiguous else 0


def _split_compound(word: str) -> tuple[str, ...]:
    if word not in _KNOWN_WORDS:
        for index in range(2, min(len(word) - 1, _MAX_WORD_LENGTH + 1)):
            if word[:index] in _KNOWN_WORDS and word[index:] in _KNOWN_WORDS:
                return word[:index], word[index:]
    return (word,)
