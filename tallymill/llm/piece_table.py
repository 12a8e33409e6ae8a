"""Represent a SentencePiece model as a lookup table to join with a segmentation lattice.

For a unigram model, the best path has the highest total score. A BPE model's scores only define
merge priority, and its encoding is the unique path on which no two adjacent pieces would have been
merged across their boundary (Berglund and van der Merwe, 2023). The table makes that check cheap.

Each BPE piece results from one merge, of the parts before and after its ``split``. That merge
crosses the boundary between pieces a and b if, when it is applied, its left part is still the last
symbol of a and its right part is still the first symbol of b. Pieces are indexed so that all such a
form a contiguous range of ``tail`` indices and all such b a contiguous range of ``head`` indices.
"""

import math
from bisect import bisect_left
from collections.abc import Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE = "▁"

# SentencePiece scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_SCHEMA = pa.schema(
    {"piece": pa.string(), "id": pa.int32(), "score": pa.float64()}
    | dict.fromkeys(
        ("split", "tail", "head", "tail_from", "tail_to", "head_from", "head_to"),
        pa.int32(),
    )
)


class PieceModel:
    """A unigram or BPE model, loaded from a file on the driver."""

    def __init__(self, path: str):
        self.proto = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=self.proto)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        all_ids = range(model.get_piece_size())
        ids = {
            model.id_to_piece(i): i
            for i in all_ids
            if not any(fn(i) for fn in special_checks)
        }
        scores = {piece: model.get_score(i) for piece, i in ids.items()}

        rules = (
            dict.fromkeys(ids, {}) if _is_unigram(model) else _build_merge_rules(scores)
        )
        rows = [
            {"piece": p, "id": ids[p], "score": scores[p], **rule}
            for p, rule in rules.items()
        ]
        self.table = pa.Table.from_pylist(rows, _SCHEMA)
        self.max_piece_chars = max(map(len, rules))
        self.unknown_id = model.unk_id()
        self.unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self.first_byte_id = next(filter(model.is_byte, all_ids), None)
        self.adds_space = model.normalize("a").startswith(SPACE)
        self.surfaces = [_surface_bytes(model, i) for i in all_ids]


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


def _surface_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    if model.is_control(piece_id) or model.is_unknown(piece_id):
        return model.decode([piece_id]).encode()
    return piece.replace(SPACE, " ").encode()


def _build_merge_rules(scores: Mapping[str, float]) -> dict[str, dict[str, int]]:
    """Compute the table's merge columns for each piece reachable through BPE merges."""
    merges = {
        piece: pair for piece in scores if (pair := _find_last_merge(piece, scores))
    }
    for piece, parts in merges.items():
        if any(part in merges and scores[part] < scores[piece] for part in parts):
            raise ValueError(
                f"piece {piece!r} is ranked before a piece that it is merged from"
            )
        if not all(part in scores for part in parts):
            raise ValueError(f"piece {piece!r} has a character that is not a piece")
    rules = {piece: {} for piece in scores if len(piece) == 1}
    rules |= {piece: {"split": len(left)} for piece, (left, _) in merges.items()}

    @cache
    def get_merge_path(piece: str, side: int) -> tuple:
        """Return the successive symbols at one end of a piece, from one character to the piece."""
        prefix = get_merge_path(merges[piece][side], side) if piece in merges else ()
        return *prefix, (scores[piece], piece)

    for name, side in (("head", 0), ("tail", 1)):
        # Sorting by merge path puts each symbol right before its extensions, latest merges first.
        paths = sorted(get_merge_path(piece, side) for piece in rules)
        for index, path in enumerate(paths):
            rules[path[-1][1]][name] = index
        for piece, parts in merges.items():
            # When two merges have the same score, the leftmost is applied first.
            cutoff = (
                scores[piece]
                if name == "tail"
                else math.nextafter(scores[piece], math.inf)
            )
            part = parts[1 - side]
            rules[piece][f"{name}_from"] = rules[part][name]
            rules[piece][f"{name}_to"] = (
                bisect_left(paths, (*get_merge_path(part, side), (cutoff, ""))) - 1
            )
    return rules


def _find_last_merge(piece: str, scores: Mapping[str, float]) -> tuple[str, ...] | None:
    symbols = list(piece)
    while len(symbols) > 2:
        pair_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        best_idx = pair_scores.index(max(pair_scores))
        if pair_scores[best_idx] == -math.inf:
            return None
        symbols[best_idx : best_idx + 2] = [symbols[best_idx] + symbols[best_idx + 1]]
    return tuple(symbols) if len(symbols) == 2 else None
