"""Apply a host's template to a page: validate class nesting, assign slots and extract the article."""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from samplewatch.llm.html_tokens import ARTICLE, BOX, END, HEADLINE, MAIN, TEXT, Page

# Score multipliers for prose inside semantic content markup and for prose in a container with a headline.
_SEMANTIC_MARKUP_BONUS = 8
_HEADLINE_BONUS = 4


class Template:
    """A host's equivalence classes, each with ordered ``tokens``. Without classes, a page is scored in isolation.

    A class with statistics also records whether it ``repeats`` within a page and, for each token,
    the mean amount of ``prose`` in its element.
    """

    def __init__(self, classes: Sequence[Mapping] | None):
        classes = classes or ()
        self._classes = [entry["tokens"] for entry in classes]
        self.places = {
            key: (class_id, rank)
            for class_id, keys in enumerate(self._classes)
            for rank, key in enumerate(keys)
        }
        self._repeating = {
            key for entry in classes if entry.get("repeats") for key in entry["tokens"]
        }
        self._prose = {
            key: mean
            for entry in classes
            for key, mean in zip(entry["tokens"], entry.get("prose", ()))
        }

    def nest(self, page: Page) -> tuple[list[int | None], set[int]]:
        """Return each token's slot and the ids of the classes that are invalid on this page.

        A slot is the gap after a token of the innermost open class, and is identified by that token's
        key. A class is valid if its tokens always appear in order and each of its occurrences is
        nested within a single slot of the other classes.
        """
        slots, invalid_ids, slot = [], set(), None
        open_classes: dict[int, int] = {}
        for key in page.keys:
            slots.append(slot)
            if key not in self.places:
                continue
            class_id, rank = self.places[key]
            if rank != open_classes.get(class_id, -1) + 1:
                invalid_ids.add(class_id)
            elif rank:
                while (inner_id := open_classes.popitem()[0]) != class_id:
                    invalid_ids.add(inner_id)
            open_classes.pop(class_id, None)
            if rank + 1 < len(self._classes[class_id]):
                open_classes[class_id] = rank
            slot = next(
                (
                    self._classes[open_id][last_rank]
                    for open_id, last_rank in reversed(open_classes.items())
                ),
                None,
            )
        return slots, invalid_ids

    def holders(self, page: Page) -> list[tuple[int, float]]:
        """Return the container index and prose weight for each token.

        An element qualifies as a container if it occurs only once or is a box with multiple text blocks.
        Its direct paragraphs get full weight. More deeply nested text, such as reader comments, is down-weighted.
        """
        key_counts = Counter(page.keys)
        ends = _element_ends(page)
        cumulative_blocks = list(accumulate(kind == TEXT for kind in page.kinds))
        containers, stack = [], [(0, 0, 1)]
        for index, (key, kind) in enumerate(zip(page.keys, page.kinds)):
            container, depth, bonus = stack[-1]
            is_unique = key_counts[key] == 1 and key not in self._repeating
            if kind == END:
                stack.pop()
            elif (
                kind >= BOX
                and is_unique
                or kind == BOX
                and cumulative_blocks[ends[index]] - cumulative_blocks[index] > 1
            ):
                container = index
                stack.append(
                    (container, 0, _SEMANTIC_MARKUP_BONUS if kind >= MAIN else bonus)
                )
            elif kind != TEXT:
                stack.append((container, depth + 1, bonus))
            containers.append((container, bonus / max(depth, 1) ** 2))
        return containers

    def prose_held(
        self, page: Page, containers: list[tuple[int, float]]
    ) -> dict[int, float]:
        """Score each container by its weighted amount of non-template prose."""
        scores = {container: 0.0 for container, _ in containers}
        with_headline = set()
        for key, kind, prose, (container, weight) in zip(
            page.keys, page.kinds, page.prose, containers
        ):
            if kind == HEADLINE:
                with_headline.add(container)
            elif prose and key not in self.places:
                scores[container] += weight * prose
        return {
            container: score * (_HEADLINE_BONUS if container in with_headline else 1)
            for container, score in scores.items()
        }

    def article(self, page: Page) -> set[int]:
        """Return the indices of the article's text tokens.

        Extraction starts from the container with the highest prose score. The host-wide mean is used when
        the template has one, so a short article still outranks a long sidebar; otherwise this page's score
        is used. An enclosing article element is included in full, and an enclosing main element contributes
        its own paragraphs. The last headline before the end of the article is also included.

        Template boilerplate is excluded unless it makes up most of an article element. In that case the
        host's pages are versions of the same story, and the shared text is the article itself.
        """
        containers = self.holders(page)
        ends = _element_ends(page)
        key_counts = Counter(page.keys)
        scores = self.prose_held(page, containers)

        def ranking_key(index: int) -> tuple[float, int]:
            key = page.keys[index]
            use_host_mean = (
                key in self._prose
                and key_counts[key] == 1
                and key not in self._repeating
            )
            return self._prose[key] if use_host_mean else scores[index], page.kinds[
                index
            ]

        best_container = max(scores, key=ranking_key)
        enclosing = [index for index in scores if index <= best_container < ends[index]]
        start = next(
            (index for index in enclosing if page.kinds[index] == ARTICLE),
            best_container,
        )
        headlines = [
            index
            for index in ends
            if page.kinds[index] == HEADLINE and index < ends[start]
        ]
        selected = {
            index
            for first in (start, *headlines[-1:])
            for index in range(first, ends[first])
        }
        innermost_main = [index for index in enclosing if page.kinds[index] == MAIN][
            -1:
        ]
        selected.update(
            index
            for index, (container, _) in enumerate(containers)
            if container in innermost_main
        )
        text_indices = {index for index in selected if page.prose[index]}
        boilerplate = {
            index for index in text_indices if page.keys[index] in self.places
        }
        if boilerplate and page.kinds[start] == ARTICLE:
            boilerplate_score = (
                Template(None).prose_held(page, containers)[best_container]
                - scores[best_container]
            )
            if boilerplate_score > ranking_key(best_container)[0]:
                boilerplate.difference_update(range(start, ends[start]))
        return text_indices - boilerplate


def enclosing_elements(page: Page) -> list[int]:
    """Return, for each token, the start tag key of the element that it opens, closes or is a direct child of."""
    elements, stack = [], []
    for key, kind in zip(page.keys, page.kinds):
        if kind > END:
            stack.append(key)
        elements.append(stack.pop() if kind == END else stack[-1])
    return elements


def _element_ends(page: Page) -> dict[int, int]:
    ends, stack = {}, []
    for index, kind in enumerate(page.kinds):
        if kind == END:
            ends[stack.pop()] = index
        elif kind != TEXT:
            stack.append(index)
    return ends
