"""Word-level suffix automaton (Blumer et al. 1985) over the passages of one reference shard."""

from collections.abc import Iterable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparecast.llm import arrays
from sparecast.llm.words import TokenizedTexts

# Symbol IDs: the passage separator, the out-of-vocabulary symbol, and the start of the shard's vocabulary.
PASSAGE_END, UNKNOWN_WORD, FIRST_WORD = 0, 1, 2


def _build_states(
    symbols: Iterable[int], doc_ids: Iterable[int]
) -> tuple[list[dict[int, int]], list, list, list]:
    """Return each state's transitions, suffix link, longest string length and earliest document ID."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    first_doc_ids = [0]
    last = 0
    for symbol, doc_id in zip(symbols, doc_ids):
        state, last = last, len(transitions)
        transitions.append({})
        links.append(0)
        lengths.append(lengths[state] + 1)
        first_doc_ids.append(doc_id)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = links[state]
        if state < 0:
            continue
        target = links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            first_doc_ids.append(first_doc_ids[target])
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = links[state]
    return transitions, links, lengths, first_doc_ids


def build(passages: pa.Table) -> bytes:
    """Build the automaton for `passages` (`doc_id`, `text`), serialized as a compressed Arrow row of flat arrays."""
    passages = passages.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    words = TokenizedTexts(passages["text"].combine_chunks())
    symbols = np.insert(words.ids + FIRST_WORD, words.bounds[1:], PASSAGE_END)
    doc_ids = np.repeat(passages["doc_id"].to_numpy(), words.counts + 1)
    transitions, links, lengths, first_doc_ids = _build_states(
        symbols.tolist(), doc_ids.tolist()
    )
    n_transitions = np.fromiter(map(len, transitions), np.int32)
    targets = np.fromiter(chain.from_iterable(map(dict.values, transitions)), np.int32)
    # Most transitions lead to the next state and most lengths grow by one, so delta encoding compresses well.
    columns = {
        "vocabulary": words.vocabulary,
        "n_moves": n_transitions,
        "symbols": np.fromiter(chain.from_iterable(transitions), np.int32),
        "jumps": targets
        - np.repeat(np.arange(len(transitions), dtype=np.int32), n_transitions),
        "links": np.array(links, np.int32),
        "length_steps": np.diff(lengths, prepend=0).astype(np.int32),
        "earliest": np.array(first_doc_ids, np.int64),
    }
    batch = pa.record_batch(
        {
            name: arrays.to_list_array(values, [0, len(values)])
            for name, values in columns.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


class SuffixAutomaton:
    """A suffix automaton deserialized from the output of `build`, ready for matching texts."""

    def __init__(self, serialized: bytes):
        batch = pa.ipc.open_stream(serialized).read_next_batch()
        self.vocabulary, *int_columns = (column.flatten() for column in batch.columns)
        n_transitions, symbols, target_deltas, links, length_deltas, first_doc_ids = (
            column.to_numpy() for column in int_columns
        )
        sources = np.repeat(np.arange(len(n_transitions)), n_transitions)
        self.n_symbols = len(self.vocabulary) + FIRST_WORD
        self.moves = dict(
            zip(
                (sources * self.n_symbols + symbols).tolist(),
                (sources + target_deltas).tolist(),
            )
        )
        self.links = links.tolist()
        self.lengths = length_deltas.cumsum().tolist()
        self.earliest = first_doc_ids.tolist()

    def matching_statistics(
        self, words: TokenizedTexts, doc_ids: Iterable[int]
    ) -> np.ndarray:
        """Return the length of the longest match ending at each word, against documents with a smaller ID."""
        vocab_symbols = pc.add(
            pc.index_in(words.vocabulary, self.vocabulary), FIRST_WORD
        ).fill_null(UNKNOWN_WORD)
        symbols = vocab_symbols.to_numpy()[words.ids].tolist()
        get_transition = self.moves.get
        n_symbols = self.n_symbols
        links = self.links
        lengths = self.lengths
        first_doc_ids = self.earliest
        match_lengths = []
        for doc_id, (start, end) in zip(doc_ids, pairwise(words.bounds.tolist())):
            state = length = 0
            for symbol in symbols[start:end]:
                while (
                    target := get_transition(state * n_symbols + symbol)
                ) is None or first_doc_ids[target] >= doc_id:
                    if not state:
                        break
                    state = links[state]
                    length = lengths[state]
                else:
                    state, length = target, length + 1
                match_lengths.append(length)
        return np.array(match_lengths, np.int64)
