"""Naive reference implementations of the operators, and synthetic text for testing them."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import accumulate, combinations, pairwise

import numpy as np

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
BOUNDARY_TOKEN = "</s>"
_SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no phrases with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnopéя", k=rng.randint(3, 11)))
        for _ in range(num_words)
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def compute_text_statistics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def get_retained_words(
    documents: Iterable[Sequence], window: int
) -> dict[int, list[str]]:
    seen, retained = set(), {}
    for doc_id, text in sorted(documents, key=lambda document: document[0]):
        words, duplicate_positions = split_words(text), set()
        for i in range(len(words) - window + 1):
            ngram = tuple(words[i : i + window])
            if ngram in seen:
                duplicate_positions.update(range(i, i + window))
            seen.add(ngram)
        retained[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return retained


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(_SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def links(
    documents: Iterable[Sequence], size: int = 5, threshold: float = 0.8
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each document pair meeting the threshold, smaller id first."""
    shingle_sets = {}
    for doc_id, text in documents:
        if words := split_words(text):
            starts = range(max(len(words) - size + 1, 1))
            shingle_sets[doc_id] = {
                " ".join(words[start : start + size]) for start in starts
            }
    similarities = {}
    for left_id, right_id in combinations(sorted(shingle_sets), 2):
        smaller, larger = sorted(
            (shingle_sets[left_id], shingle_sets[right_id]), key=len
        )
        if len(smaller) / len(larger) >= threshold:
            overlap = len(smaller & larger)
            if (
                similarity := overlap / (len(smaller) + len(larger) - overlap)
            ) >= threshold:
                similarities[left_id, right_id] = similarity
    return similarities


def classes(
    documents: Sequence[Sequence], **settings: float
) -> list[tuple[int, int, int]]:
    """Return each document's id, the smallest id in its connected component, and its degree."""
    adjacency = defaultdict(set)
    for src, dst in links(documents, **settings):
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    components: dict[int, int] = {}
    for doc_id in sorted(document[0] for document in documents):
        frontier = {doc_id} - components.keys()
        while frontier:
            components.update(dict.fromkeys(frontier, doc_id))
            frontier = {
                dst for src in frontier for dst in adjacency[src]
            } - components.keys()
    return [
        (doc_id, component_id, len(adjacency[doc_id]))
        for doc_id, component_id in components.items()
    ]


def nearest(
    vectors: dict[int, Sequence[float]], query_ids: Iterable[int], k: int
) -> list[tuple]:
    """Return (query id, rank, id, cosine) for each query's k nearest neighbours, excluding itself."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    rows = []
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id]).sum(axis=1) / (
            norms * norms[ids == query_id]
        )
        top_k = [
            row for row in np.lexsort([ids, -scores])[: k + 1] if ids[row] != query_id
        ][:k]
        rows += [
            (query_id, i + 1, int(ids[row]), float(scores[row]))
            for i, row in enumerate(top_k)
        ]
    return rows


def recall(actual: Sequence[tuple], ground_truth: Sequence[tuple]) -> float:
    """Return the fraction of true neighbours that were retrieved with their exact score."""
    expected = {(query_id, *rest) for query_id, _, *rest in ground_truth}
    return len(expected & {(query_id, *rest) for query_id, _, *rest in actual}) / len(
        expected
    )


def train_product_quantizer(
    vectors: np.ndarray, parts: int, entries: int, rounds: int
) -> tuple[np.ndarray, ...]:
    """Return codebooks, codes and errors for vectors in key order, using brute-force k-means."""
    codebooks, codes, errors = [], [], 0
    for subvectors in np.split(
        np.floor(1024 * vectors).astype(np.int64), parts, axis=1
    ):
        codebook = subvectors[:entries].copy()
        for iteration in range(rounds + 1):
            distances = np.array(
                [((subvectors - centroid) ** 2).sum(axis=1) for centroid in codebook]
            )
            labels = distances.argmin(axis=0)
            for label in set(labels) if iteration < rounds else ():
                codebook[label] = (
                    subvectors[labels == label].sum(axis=0) // (labels == label).sum()
                )
        codebooks.append(codebook)
        codes.append(labels)
        errors += distances.min(axis=0)
    return np.array(codebooks), np.array(codes, np.uint8).T, errors


def hash_row(*fields: object) -> str:
    return sha256(
        "".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def hash_document(row: dict) -> str:
    return hash_row(
        *(row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    )


def build_merkle_tree(
    digests: Sequence[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's proof: its left and right siblings at every level."""
    proofs, span = [[] for _ in digests], 1
    while len(digests) > 1:
        groups = [
            digests[start : start + fanout] for start in range(0, len(digests), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, slot = divmod(leaf_index // span, fanout)
            proof.append(
                (
                    "".join(groups[group_index][:slot]),
                    "".join(groups[group_index][slot + 1 :]),
                )
            )
        digests, span = [sha256("".join(group)) for group in groups], span * fanout
    return digests[0], proofs


def manifest(leaves: Iterable[Sequence], fanout: int = 8) -> list[tuple]:
    """Return sorted (group, key, leaf) rows, each extended with its subroot, root and proof."""
    groups = defaultdict(list)
    for row in sorted(
        leaves, key=lambda row: [(value is not None, value) for value in row]
    ):
        groups[row[0]].append(row)
    trees = [
        build_merkle_tree([leaf for _, _, leaf in rows], fanout)
        for rows in groups.values()
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return [
        (*row, subroot, root, proof + subroot_proof)
        for rows, (subroot, proofs), subroot_proof in zip(
            groups.values(), trees, subroot_proofs, strict=True
        )
        for row, proof in zip(rows, proofs, strict=True)
    ]


def compute_merkle_path(leaf: str, proof: Iterable[tuple[str, str]]) -> list[str]:
    return list(
        accumulate(
            proof, lambda node, siblings: sha256(node.join(siblings)), initial=leaf
        )
    )


class KneserNey:
    """Non-toxic and toxic language models fit on (text, class) examples by the recursive definition."""

    def __init__(
        self, examples: Iterable[Sequence], pair_discount: float, unseen: int
    ) -> None:
        self.discounts = defaultdict(
            lambda: pair_discount, {"<word>": 0.75, "<stem>": 0.75}
        )
        self.unseen = unseen
        self.uses = defaultdict(lambda: [0, 0])
        self.counts = defaultdict(Counter)
        for text, is_toxic in set(examples):
            for context, word in set(pairwise([BOUNDARY_TOKEN, *self.symbols(text)])):
                for ngram in self.backing_off(context, word):
                    self.uses[ngram][is_toxic] += 1
                for history, token in self.backing_off(context, word):
                    self.counts[history][token] += 1
                    if self.counts[history][token] > 1:
                        break
        class_totals = np.sum(list(self.uses.values()), axis=0)
        self.prior = class_totals / class_totals.sum()
        self.total = cache(
            lambda history: sum(self.kept(history, t) for t in self.counts[history])
        )

    @staticmethod
    def symbols(text: str | None) -> list[str]:
        return [*re.findall(r"[^\W_]+", (text or "").lower()), BOUNDARY_TOKEN]

    @staticmethod
    def backing_off(history: str, token: str) -> list[tuple[str, str]]:
        backoff_chain = [(history, token), ("<word>", token), ("<stem>", token[:4])]
        return backoff_chain[{"<word>": 1, "<stem>": 2}.get(history, 0) :]

    def kept(self, history: str, token: str) -> np.ndarray:
        if token not in self.counts[history]:
            return np.zeros(2)
        class_probs = self.prior
        for ngram in reversed(self.backing_off(history, token)):
            counts = np.array(self.uses[ngram])
            excess = np.maximum(
                counts - 8 * (counts[::-1] + 1) * class_probs / class_probs[::-1] - 1.5,
                0,
            )
            class_probs = (
                excess + (counts.sum() - excess.sum()) * class_probs
            ) / counts.sum()
        return (
            (self.counts[history][token] - self.discounts[history])
            * class_probs
            / self.prior
        )

    def chances(self, context: str, word: str) -> np.ndarray:
        probs = np.ones(2)
        for history, token in reversed(self.backing_off(context, word)):
            probs /= self.unseen if history in ("<word>", "<stem>") else 1
            if backoff_mass := self.discounts[history] * len(self.counts[history]):
                probs = (self.kept(history, token) + backoff_mass * probs) / (
                    self.total(history) + backoff_mass
                )
        return probs

    def log_likelihoods(self, text: str | None) -> np.ndarray:
        bigrams = pairwise([BOUNDARY_TOKEN, *self.symbols(text)])
        return np.log([self.chances(*bigram) for bigram in bigrams]).mean(axis=0)
