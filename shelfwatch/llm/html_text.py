"""Extract the main text of web pages using tag-path ratios.

Based on Wu, Li, Hu and Wu, "Web news extraction via path ratios" (2013): an article's blocks share a few tag paths,
and those paths have a lot of text and punctuation per occurrence. For each page:

1. Aggregate: compute each path's non-link text length and punctuation count per occurrence of its parent. An
   article's paragraphs share one parent, whereas each comment or teaser has its own.
2. Smooth: propagate both ratios up the path tree, decaying at each level, so that neighbouring paths pool them.
3. Fuse: score each path as the geometric mean of the two ratios, or its parent's score if that is higher. Headings,
   lists and short paragraphs thus inherit the score of the container they share with long paragraphs.
4. Threshold: keep the paths that score close to the page's best, along with anything between their blocks. Under one
   headline, paths with the same tags are kept together, so an article can be split across containers of any size.

Markup that indicates boilerplate penalizes its subtree, but a class or id alone never excludes it. The path with the
best ratios after penalties is the article, and its ancestors are treated as wrappers regardless of their names.
Semantic tags and roles carry more weight than names: see ``_find_excluded_paths``.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwatch.llm.html_blocks import HEADING_TAGS, PageReader, TagPath
from shelfwatch.llm.html_names import (
    COMMENT_WORDS,
    MILD,
    PLAIN,
    STRONG,
    doubt_about,
    tokenize_names,
    label_to_boilerplate_name,
)
from shelfwatch.llm.support.tasks import make_text_udf

# Clause and sentence punctuation in Latin, Chinese, Japanese, Arabic and Devanagari scripts.
PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")

# Page layout elements, and elements that only group lines of text.
_LAYOUT_TAGS = frozenset(
    {
        "article",
        "aside",
        "div",
        "footer",
        "form",
        "header",
        "main",
        "nav",
        "section",
        "td",
    }
)
_TEXT_GROUP_TAGS = frozenset({"blockquote", "dl", "figure", "ol", "ul"})
_RECORD_CONTAINER_TAGS = _LAYOUT_TAGS | {"ol", "ul"}
# Elements that never continue the text of their neighbours.
_SELF_CONTAINED_TAGS = frozenset({"article", "main", "td"})
# Penalty reduction for a path that contains one of these tags and is therefore more likely to be a wrapper.
_LANDMARKS = {"main": 2, "h1": 2, "h2": 1}

Penalties = Mapping[TagPath, int]
Scores = Mapping[TagPath, float]


@dataclass(frozen=True)
class PathRatios:
    """Main-text extractor with parameters for smoothing, weighting and thresholding path ratios.

    Ratios are multiplied by the decay factor ``fading`` at each level up, except within an article or when leaving a
    list or quotation. Scores are multiplied by ``boost`` inside a headline's container, and again inside an article.
    ``trust`` holds the weight for each penalty level. A path with a ``MILD`` penalty is only downweighted to the extent
    that its per-block ratio falls below ``par`` times the article's. Content must score at least ``threshold`` times
    the best score.
    """

    fading: float = 0.25
    boost: float = 3.0
    trust: tuple[float, ...] = (1.0, 1.0, 0.5, 0.1, 0.02)
    par: float = 0.33
    threshold: float = 0.6
    max_link_share: float = 0.5

    def main_text(self, html: str) -> str:
        """Return a page's content blocks in document order, one per line."""
        page = PageReader(PUNCTUATION).read(html)
        paths, penalties = page.paths, _compute_penalties(page.paths)
        scores = self.fused(paths, penalties)
        if (best_path := self._core(paths, scores, penalties)) is None:
            return ""
        if wrappers := [path for path in best_path.way_up() if penalties[path]]:
            penalties |= dict.fromkeys(wrappers, 0)
            scores = self.fused(paths, penalties)

        factors = self._factors(paths, best_path, penalties)
        weights = {paths[0]: 1.0}
        best_score = scores[best_path]
        for path in paths[1:]:
            weights[path] = weights[path.parent] * factors[path]
            # Cap heavily penalized paths at the article's score so that length alone cannot make them content.
            own_score = (
                min(scores[path], best_score)
                if weights[path] <= self.trust[STRONG]
                else scores[path]
            )
            scores[path] = max(
                own_score * weights[path], scores[path.parent] * factors[path]
            )
        min_score = self.threshold * max(scores.values())
        trusted = {path for path in paths if weights[path] >= self.threshold}
        content = {path for path in paths if scores[path] >= min_score}
        content |= trusted & _find_headline_context(paths, content)
        content |= trusted & (
            _find_paths_with_same_tags(paths, content)
            | _find_sibling_articles(paths, content)
        )
        if not any(path.tag == "h1" for path in content):
            content |= trusted & _find_headline_articles(paths)
        orphans = _find_orphan_headings(paths, content | trusted)
        in_article = _with_descendants(
            paths, {path for path in paths if path.tag == "article"}
        )
        return "\n".join(
            self._in_order(
                page.blocks, content - orphans, trusted - orphans, in_article
            )
        )

    def fused(self, paths: list[TagPath], penalties: Penalties) -> dict[TagPath, float]:
        """Score each path as the geometric mean of its two smoothed ratios, boosted by its location in the page."""
        articles = {
            path for path in paths if path.tag == "article" and not penalties[path]
        }
        article_counts = _subtree_totals(paths, articles.__contains__)
        articles |= {
            path for path in paths if path.tag == "main" and not article_counts[path]
        }
        in_article = _with_descendants(paths, articles)
        headlines = _find_headlines(paths, penalties)
        headline_counts = _subtree_totals(paths, headlines.__contains__)
        containers = {path.parent for path in headlines} | {
            path for path in articles if headline_counts[path]
        }
        under_headline = _with_descendants(paths, containers)
        text_ratios = self._smoothed(
            paths, in_article, penalties, lambda path: path.chars - path.link_chars
        )
        punct_ratios = self._smoothed(
            paths, in_article, penalties, lambda path: path.marks + path.blocks
        )
        scores = {
            path: math.sqrt(text_ratios[path] * punct_ratios[path])
            * self.boost ** ((path in under_headline) + (path in in_article))
            for path in paths
        }
        return scores | dict.fromkeys(
            _find_excluded_paths(paths, penalties, in_article, article_counts), 0.0
        )

    def _smoothed(
        self,
        paths: list[TagPath],
        in_article: set[TagPath],
        penalties: Penalties,
        metric: Callable[[TagPath], int],
    ) -> Counter:
        """Compute each path's ratio for ``metric`` and propagate it upwards, stopping at penalties above ``MILD``."""
        ratios = Counter()
        for path in reversed(paths):
            parent = path.parent or path
            is_penalized = penalties[path] > MILD
            # A single container owns its direct text. Text in paragraphs or repeated containers counts for the parent.
            is_container = path.tag in _LAYOUT_TAGS and (
                path.children or path.elements <= parent.elements
            )
            owner = path if is_container or is_penalized else parent
            ratios[owner] += metric(path) / owner.elements
            if not is_penalized:
                skip_decay = parent in in_article or path.tag in _TEXT_GROUP_TAGS
                ratios[path.parent] += ratios[path] * (
                    path.elements / parent.elements if skip_decay else self.fading
                )
        return ratios

    def _core(
        self, paths: list[TagPath], scores: Scores, penalties: Penalties
    ) -> TagPath | None:
        """Return the best-scoring path, or ``None`` if it scores lower than a single-character page would.

        Branches are compared bottom-up, each weighted by its highest penalty, so a penalty on a common ancestor does
        not affect the comparison between two candidates.
        """
        best = {path: (scores[path], path) for path in paths}
        landmarks = Counter()
        for path in reversed(paths[1:]):
            # Sidebars and comments also have subheadings, so a subheading is not enough to reduce a PLAIN penalty.
            is_fixed = path.is_declared or (
                penalties[path] == PLAIN and landmarks[path] < _LANDMARKS["h1"]
            )
            penalty = (
                penalties[path]
                if is_fixed
                else max(penalties[path] - landmarks[path], 0)
            )
            score, candidate = best[path]
            score = min(score, scores[candidate] * self.trust[penalty])
            if score > best[path.parent][0]:
                best[path.parent] = score, candidate
            if not path.is_declared or not penalty:
                landmarks[path.parent] = max(
                    landmarks[path.parent], landmarks[path], _LANDMARKS.get(path.tag, 0)
                )
        score, candidate = best[paths[0]]
        return candidate if score >= 1 else None

    def _factors(
        self, paths: list[TagPath], best_path: TagPath, penalties: Penalties
    ) -> Scores:
        """Return the score multiplier for the last element of each path."""
        block_ratios = Counter()
        for path in reversed(paths):
            block_ratios[path] = max(block_ratios[path], _block_ratio([path]))
            block_ratios[path.parent] = max(
                block_ratios[path.parent],
                block_ratios[path] * (penalties[path] <= MILD),
            )
        penalized = _with_descendants(
            paths, {path for path in paths if penalties[path] > MILD}
        )
        article_paths = _with_descendants(paths, {best_path}) - penalized
        baseline = self.par * _block_ratio(list(article_paths))
        return {
            path: self.trust[penalty]
            * (
                block_ratios[path] / baseline
                if penalty == MILD and block_ratios[path] < baseline
                else 1
            )
            for path, penalty in penalties.items()
        }

    def _in_order(
        self,
        blocks: list[tuple[TagPath, str]],
        content: set[TagPath],
        trusted: set[TagPath],
        in_article: set[TagPath],
    ) -> list[str]:
        """Return the content blocks in order, plus trusted blocks between them or between the headline and the body.

        Links before or after the body text are dropped as navigation, unless in an article or under a subheading.
        """
        low_link_density = {
            path
            for path in content | trusted
            if path.link_chars <= self.max_link_share * path.chars
        }
        prose = content & (low_link_density | in_article)
        body_indices = [
            index
            for index, (path, _) in enumerate(blocks)
            if path in prose and path.tag not in HEADING_TAGS
        ]
        body_range = (
            range(body_indices[0], body_indices[-1]) if body_indices else range(0)
        )
        intro_paths = [path for path, _ in blocks[: body_range.start]]
        if headline_indices := [
            index
            for index, path in enumerate(intro_paths)
            if path.tag == "h1" and path in prose
        ]:
            prose |= (
                trusted
                & low_link_density
                & _find_lead_paths(intro_paths[headline_indices[-1] :])
            )
        lines, follows_subheading = [], False
        for index, (path, text) in enumerate(blocks):
            if path in content and (follows_subheading or path.tag in HEADING_TAGS):
                prose.add(path)
            if path in prose or (index in body_range and path in trusted):
                lines.append(text)
            follows_subheading = (
                path in prose and path.tag in HEADING_TAGS and len(lines) > 1
            )
        return lines


def extract_main_text(
    pages: DataFrame, ratios: PathRatios = PathRatios(), html: str = "html"
) -> DataFrame:
    """Add or replace a ``text`` column with the article text of each full HTML page, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and ``<br>`` ends a block. Pages that are
    null, empty or contain only links and boilerplate fragments yield an empty string. Malformed markup is parsed on a
    best-effort basis. Paths with tied scores are treated equally. Each input row produces one output row, regardless
    of length, nesting depth or duplicates, so empty input gives empty output.
    """

    def extract_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [ratios.main_text(document) for document in documents.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        "text", make_text_udf(pages.sparkSession, extract_batch, pa.string())(html)
    )


def _compute_penalties(paths: list[TagPath]) -> dict[TagPath, int]:
    """Compute the boilerplate penalty for each path's last element from its markup and contents."""
    heading_counts = _subtree_totals(paths, lambda path: path.tag in HEADING_TAGS)
    punct_counts = _subtree_totals(paths, lambda path: path.marks)
    penalties = {}
    comments_and_teasers = set(_find_comments_and_teasers(paths))
    headers = set()
    for path in paths:
        is_boilerplate = (
            path.is_declared
            or path in comments_and_teasers
            or _is_comment_section(path)
        )
        penalties[path] = (
            PLAIN if is_boilerplate else max(path.class_doubt, _id_penalty(path))
        )
        if path.parent in headers or path.is_article_header:
            # In an article's own header, keep only the headings and the lead (sentences as dense as the article's).
            penalties[path] = (
                0
                if heading_counts[path]
                else max(penalties[path], MILD if punct_counts[path] else PLAIN)
            )
            headers.add(path)
    return penalties


def _find_excluded_paths(
    paths: list[TagPath],
    penalties: Penalties,
    in_article: set[TagPath],
    article_counts: Counter,
) -> set[TagPath]:
    """Return the boilerplate paths that the page's semantic markup rules out as article candidates.

    This covers boilerplate declared by tag or role, and clearly named boilerplate on a page that declares its article
    elsewhere. Either remains a candidate if it contains an article, or contains a headline while no declared article
    has text, since it may be a wrapper or be missing its end tag. A class or id alone never overrides an ``h1``.
    """
    boilerplate = {
        path
        for path in paths
        if penalties[path] == PLAIN or (path.is_declared and penalties[path])
    }
    has_text = any(
        path.chars > path.link_chars
        for path in in_article - _with_descendants(paths, boilerplate)
    )
    headline_counts = _subtree_totals(paths, lambda path: path.tag == "h1")
    landmark_counts = _subtree_totals(paths, lambda path: path.tag in _LANDMARKS)
    non_wrappers = {
        path
        for path in boilerplate
        if not article_counts[path] and (has_text or not landmark_counts[path])
    }
    excluded_by_name = {
        path
        for path in non_wrappers - in_article
        if in_article and not headline_counts[path]
    }
    return _with_descendants(
        paths, excluded_by_name | {path for path in non_wrappers if path.is_declared}
    )


def _is_comment_section(path: TagPath) -> bool:
    """Check for a subheading such as "3 Comments" followed only by containers.

    An article section with the same title would also contain paragraphs.
    """
    first_child, *rest = path.children.values() or [path]
    if (
        first_child.tag not in HEADING_TAGS - {"h1"}
        or not rest
        or any(child.tag not in _RECORD_CONTAINER_TAGS for child in rest)
    ):
        return False
    return first_child.elements == path.elements and bool(
        tokenize_names(label_to_boilerplate_name(first_child.first_text))
        & COMMENT_WORDS
    )


def _id_penalty(path: TagPath) -> int:
    """Return the boilerplate penalty for a path's id.

    A penalty below ``PLAIN`` is reduced if the id may be a section anchor, and capped at ``MILD`` if the id also
    matches the section's title.
    """
    penalty = doubt_about(path.telling_id)
    first_child = next(iter(path.children.values()), path)
    if penalty in (0, PLAIN) or not (
        path.tag == "section" or first_child.tag in HEADING_TAGS
    ):
        return penalty
    return (
        min(penalty - 1, MILD)
        if tokenize_names(path.telling_id) <= tokenize_names(first_child.first_text)
        else penalty - 1
    )


def _find_comments_and_teasers(paths: list[TagPath]) -> list[TagPath]:
    """Return the nested articles that are comments or teasers rather than part of the enclosing article.

    They have no title of their own, and are repeated, have a byline, or fill a container under a subheading.
    """
    in_article = _with_descendants(
        paths, {path for path in paths if path.tag == "article"}
    )
    nested = [
        path for path in paths if path.tag == "article" and path.parent in in_article
    ]
    if not nested:
        return []
    title_counts = _subtree_totals(
        paths, lambda path: path.tag in HEADING_TAGS and path.chars > path.link_chars
    )
    byline_counts = _subtree_totals(
        paths, lambda path: path.tag in ("footer", "header")
    )
    paragraph_counts = _subtree_totals(
        paths, lambda path: path.blocks * (path.tag not in HEADING_TAGS)
    )
    sibling_counts = Counter(path.parent for path in nested)
    untitled = [path for path in nested if not title_counts[path]]

    def is_comment_or_teaser(path: TagPath) -> bool:
        fills_container = (
            path.parent.tag != "article"
            and title_counts[path.parent]
            and paragraph_counts[path.parent] == paragraph_counts[path]
        )
        return (
            sibling_counts[path.parent] * path.elements > 1
            or byline_counts[path]
            or fills_container
        )

    return list(filter(is_comment_or_teaser, untitled))


def _block_ratio(paths: list[TagPath]) -> float:
    """Compute the fused ratio of ``paths``, normalized per block instead of per parent."""
    n_chars = sum(path.chars - path.link_chars for path in paths)
    n_blocks = sum(path.blocks for path in paths)
    return math.sqrt(n_chars * (n_blocks + sum(path.marks for path in paths))) / (
        n_blocks or 1
    )


def _find_headlines(paths: list[TagPath], penalties: Penalties) -> set[TagPath]:
    """For each ``h1`` with non-link text, return the outermost path that contains it and no other text.

    The search stops before any ancestor with a ``PLAIN`` penalty.
    """
    block_counts = _subtree_totals(paths, lambda path: path.blocks)
    headlines = set()
    for path in paths:
        if path.tag == "h1" and path.chars > path.link_chars:
            outermost = path
            while (
                (parent := outermost.parent).parent
                and block_counts[parent] == block_counts[path]
                and penalties[parent] < PLAIN
            ):
                outermost = parent
            headlines.add(outermost)
    return headlines


def _find_headline_context(paths: list[TagPath], content: set[TagPath]) -> set[TagPath]:
    """Return the headlines whose container has content, along with their sibling text.

    Sibling layout elements are skipped because they may be unrelated to the article.
    """
    content_counts = _subtree_totals(paths, content.__contains__)
    headlines = _find_headlines(paths, Counter())
    containers = {path.parent for path in headlines} | {
        path.parent for path in paths if path.tag == "h2"
    }
    candidates = {
        path
        for path in paths
        if path in headlines
        or (path.parent in containers and path.tag not in _LAYOUT_TAGS)
    }
    return _with_descendants(
        paths, {path for path in candidates if content_counts[path.parent]}
    )


def _find_paths_with_same_tags(
    paths: list[TagPath], content: set[TagPath]
) -> set[TagPath]:
    """Return the paths whose tag sequence below a headline's container matches that of a content path with text.

    The page root does not count as a container, since its columns and bars share the same tags too.
    """
    containers = {path.parent for path in _find_headlines(paths, Counter())} - {
        paths[0]
    }
    canonical_paths, first_seen = {}, {}
    for path in paths:
        if path in containers:
            canonical_paths[path] = path
        elif path.parent in canonical_paths and path.tag not in _SELF_CONTAINED_TAGS:
            canonical_paths[path] = first_seen.setdefault(
                (canonical_paths[path.parent], path.tag), path
            )
    canonical_content = {
        canonical_paths[path]
        for path in content
        if path.chars and path in canonical_paths
    }
    return {
        path
        for path, canonical in canonical_paths.items()
        if canonical in canonical_content
    }


def _find_sibling_articles(paths: list[TagPath], content: set[TagPath]) -> set[TagPath]:
    """Return the articles that share a parent and a heading level with a content article.

    Teasers do not match because their titles are lower-level headings or links.
    """
    titles = [
        path
        for path in reversed(paths)
        if path.tag in HEADING_TAGS and path.chars > path.link_chars
    ]
    group_keys = {
        title.parent: (title.parent.parent, title.tag)
        for title in titles
        if title.parent.tag == "article"
    }
    content_keys = {key for article, key in group_keys.items() if article in content}
    return _with_descendants(
        paths, {article for article, key in group_keys.items() if key in content_keys}
    )


def _find_headline_articles(paths: list[TagPath]) -> set[TagPath]:
    """Return the article subtree containing the page's only headline, which is content regardless of its length."""
    headline_counts = _subtree_totals(
        paths,
        lambda path: path.blocks * (path.tag == "h1" and path.chars > path.link_chars),
    )
    articles = {
        path for path in paths if path.tag == "article" and headline_counts[path]
    }
    return (
        _with_descendants(paths, articles)
        if sum(map(headline_counts.get, articles)) == 1
        else set()
    )


def _find_lead_paths(intro_paths: list[TagPath]) -> set[TagPath]:
    """Return the paths in ``intro_paths`` that share a container with its first entry, the headline."""
    containers = {path for path in intro_paths[0].way_up() if path.parent}
    return {
        path
        for path in intro_paths
        if path.parent in containers
        or (path.parent and path.parent.parent in containers)
    }


def _find_orphan_headings(paths: list[TagPath], retained: set[TagPath]) -> set[TagPath]:
    """Return the container subtrees in which only a subheading, such as "3 responses", is retained."""
    text_paths = {
        path
        for path in retained
        if path.chars and (path.tag == "h1" or path.tag not in HEADING_TAGS)
    }
    content_counts = _subtree_totals(
        paths, lambda path: path.is_article_header or path in text_paths
    )
    dropped_chars = _subtree_totals(
        paths, lambda path: path.chars * (path not in retained)
    )
    headers = _with_descendants(
        paths, {path for path in paths if path.is_article_header}
    )
    empty_containers = {
        path
        for path in paths
        if path.tag in _LAYOUT_TAGS and dropped_chars[path] and not content_counts[path]
    }
    return _with_descendants(paths, empty_containers - headers)


def _subtree_totals(paths: list[TagPath], metric: Callable[[TagPath], int]) -> Counter:
    totals = Counter()
    for path in reversed(paths):
        totals[path] += metric(path)
        totals[path.parent] += totals[path]
    return totals


def _with_descendants(paths: list[TagPath], roots: set[TagPath]) -> set[TagPath]:
    subtree_paths = set(roots)
    for path in paths:
        if path.parent in subtree_paths:
            subtree_paths.add(path)
    return subtree_paths
