"""A small neural network that predicts a masked token from the context on both sides of it.

The context embeddings feed one tanh layer. The output is a two-level hierarchical softmax, first over
classes of similar frequency and then within the class (Mikolov et al., 2011), which is exact at a
fraction of the cost of a flat softmax. The most frequent tokens each have an embedding and an output.
Out-of-vocabulary (tail) tokens are hashed into buckets that each have one of both, and the caller adds
a tail token's log-probability within its bucket.
"""

from collections.abc import Iterable

import numpy as np

from wireloom.llm.arrays import HashIndex, lengths_to_offsets, is_new, expand_ranges
from wireloom.llm.text import TextBlock
from wireloom.llm.vocabulary import Vocabulary

N_CLASSES = 32
# Bucket on the upper half of the hash, whose bits are well mixed.
BUCKET_SHIFT = 32
BATCH_TOKENS = 8192
# A small corpus uses smaller batches, so that training still takes about this many steps.
MIN_STEPS = 100
LEARNING_RATE = 0.1


class WindowNetwork:
    """The network architecture. Its weights are one flat array, so that replicas are easily averaged.

    ``tail_counts`` holds the corpus token count of each hash bucket. If omitted, there is one bucket.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        radius: int,
        width: int,
        hidden: int,
        tail_counts: np.ndarray | None = None,
    ):
        if tail_counts is None:
            tail_counts = np.array([vocabulary.n_tokens - vocabulary.counts.sum()])
        self._index = HashIndex(vocabulary.hashes)
        self._n_buckets = len(tail_counts)
        # Spread one pseudocount across the buckets to reserve probability for unseen tokens.
        self._counts = np.concatenate(
            [tail_counts + 1 / self._n_buckets, vocabulary.counts]
        )
        self._edge = n_outputs = len(self._counts)
        self._neighbours = np.delete(np.arange(-radius, radius + 1), radius)

        cumulative_mass = np.cumsum(np.sqrt(self._counts))
        is_class_start = is_new(
            np.ceil(cumulative_mass / cumulative_mass[-1] * N_CLASSES)
        )
        self._class_of = np.cumsum(is_class_start) - 1
        self._class_bounds = np.append(np.flatnonzero(is_class_start), n_outputs)

        character_counts = vocabulary.character_counts + 1 / len(
            vocabulary.character_counts
        )
        total_count = character_counts.sum() + vocabulary.n_tokens + 1
        self._log_character = np.log(character_counts / total_count).astype(np.float32)
        self._log_token_end = np.log((vocabulary.n_tokens + 1) / total_count)

        n_classes = len(self._class_bounds) - 1
        self._shapes = {
            "embedding": (n_outputs + 1, width),
            "hidden": (2 * radius * width, hidden),
            "hidden_bias": (hidden,),
            "class": (n_classes, hidden),
            "class_bias": (n_classes,),
            "token": (n_outputs, hidden),
            "token_bias": (n_outputs,),
        }
        self._layer_bounds = lengths_to_offsets(
            [np.prod(shape) for shape in self._shapes.values()]
        )

    def initial_weights(self, rng: np.random.Generator) -> np.ndarray:
        """Return initial weights that predict each token by its unigram frequency."""
        weights = np.zeros(self._layer_bounds[-1], np.float32)
        layers = self._layers(weights)
        layers["embedding"][:] = rng.normal(0, 0.1, self._shapes["embedding"])
        layers["hidden"][:] = rng.normal(
            0, len(layers["hidden"]) ** -0.5, self._shapes["hidden"]
        )
        layers["class_bias"][:] = np.log(np.bincount(self._class_of, self._counts))
        layers["token_bias"][:] = np.log(self._counts)
        return weights

    def trained(
        self, weights: np.ndarray, blocks: Iterable[TextBlock], rng: np.random.Generator
    ) -> np.ndarray:
        """Return the weights after one epoch of Adagrad, in which each token is masked once."""
        sequence = np.concatenate([self._sequence(block) for block in blocks])
        positions = rng.permutation(
            np.flatnonzero(sequence != self._edge).astype(np.int32)
        )
        weights, squared_grad_sum, gradient = (
            weights.copy(),
            np.ones_like(weights),
            np.empty_like(weights),
        )
        batch_size = int(np.clip(len(positions) // MIN_STEPS, 32, BATCH_TOKENS))
        for start in range(0, len(positions), batch_size):
            self.log_probabilities(
                weights, sequence, positions[start : start + batch_size], gradient
            )
            squared_grad_sum += gradient * gradient
            gradient *= np.float32(LEARNING_RATE)
            gradient /= np.sqrt(squared_grad_sum)
            weights -= gradient
        return weights

    def token_scores(self, weights: np.ndarray, block: TextBlock) -> np.ndarray:
        """Return the log-probability of each token in a block, or of a tail token's bucket, given its context."""
        sequence = self._sequence(block)
        positions = np.flatnonzero(sequence != self._edge)
        scores = np.zeros(len(positions))
        # Sort by frequency so that each batch spans few classes.
        for batch in np.array_split(
            np.argsort(sequence[positions]), len(positions) // BATCH_TOKENS + 1
        ):
            scores[batch] = self.log_probabilities(weights, sequence, positions[batch])
        return scores

    def tail(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of a block's tail tokens, and the log count of each one's bucket."""
        token_ids = self._numbers(block.tokens.hashes)
        tail_indices = np.flatnonzero(token_ids < self._n_buckets)
        return (
            tail_indices,
            np.log(self._counts[: self._n_buckets])[token_ids[tail_indices]],
        )

    def spelling_scores(
        self, block: TextBlock, token_indices: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each selected token under a character unigram model."""
        lengths = block.tokens.lengths[token_indices]
        char_log_probs = self._log_character.take(
            block.lowered[expand_ranges(block.tokens.begins[token_indices], lengths)],
            mode="clip",
        )
        return (
            np.add.reduceat(
                char_log_probs, lengths_to_offsets(lengths)[:-1], dtype=float
            )
            + self._log_token_end
        )

    def log_probabilities(
        self,
        weights: np.ndarray,
        sequence: np.ndarray,
        positions: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log-probabilities of the tokens at ``positions``.

        ``gradient``, if given, is overwritten with the gradient of their total negative log-likelihood.
        """
        layers = self._layers(weights)
        order = np.argsort(sequence[positions])
        targets = sequence.take(positions[order])
        context = sequence.take(positions[order, None] + self._neighbours).astype(
            np.int64
        )
        inputs = (
            layers["embedding"]
            .take(context, axis=0)
            .reshape(len(positions), len(layers["hidden"]))
        )
        hidden_state = np.tanh(inputs @ layers["hidden"] + layers["hidden_bias"])
        scores, hidden_grad = np.zeros(len(positions), np.float32), np.zeros_like(
            hidden_state
        )
        if gradient is not None:
            gradient.fill(0)
            layer_grads = self._layers(gradient)

        def accumulate_log_softmax(
            layer: str, outputs: slice, rows: slice, labels: np.ndarray
        ) -> None:
            layer_weights = layers[layer][outputs]
            target_indices = (labels, np.arange(len(labels)))
            logits = layer_weights @ hidden_state[rows].T
            logits += layers[f"{layer}_bias"][outputs, None]
            logits -= logits.max(axis=0)
            scores[rows] += logits[target_indices]
            probs = np.exp(logits, out=logits)
            exp_sums = probs.sum(axis=0)
            scores[rows] -= np.log(exp_sums)
            if gradient is not None:
                probs /= exp_sums
                probs[target_indices] -= 1
                layer_grads[layer][outputs], layer_grads[f"{layer}_bias"][outputs] = (
                    probs @ hidden_state[rows],
                    probs.sum(axis=1),
                )
                hidden_grad[rows] += probs.T @ layer_weights

        accumulate_log_softmax(
            "class", slice(None), slice(None), self._class_of[targets]
        )
        row_bounds = np.searchsorted(targets, self._class_bounds)
        for i in np.flatnonzero(
            (np.diff(row_bounds) > 0) & (np.diff(self._class_bounds) > 1)
        ):
            outputs, rows = slice(*self._class_bounds[i : i + 2]), slice(
                *row_bounds[i : i + 2]
            )
            accumulate_log_softmax(
                "token", outputs, rows, targets[rows] - outputs.start
            )

        if gradient is not None:
            hidden_grad *= 1 - hidden_state * hidden_state
            layer_grads["hidden"][:], layer_grads["hidden_bias"][:] = (
                inputs.T @ hidden_grad,
                hidden_grad.sum(axis=0),
            )
            context_ids = context.ravel()
            input_grad = (hidden_grad @ layers["hidden"].T).reshape(context.size, -1)
            for embedding_dim_grad, input_dim_grad in zip(
                layer_grads["embedding"].T, input_grad.T
            ):
                embedding_dim_grad[:] = np.bincount(
                    context_ids, input_dim_grad, len(embedding_dim_grad)
                )
        input_order_scores = np.empty_like(scores)
        input_order_scores[order] = scores
        return input_order_scores

    def _sequence(self, block: TextBlock) -> np.ndarray:
        """Encode a block as token IDs, padding each text so that no context window crosses into another."""
        tokens = block.tokens
        radius = self._neighbours[-1]
        sequence = np.full(
            len(tokens.hashes) + radius * (len(block) + 1), self._edge, np.int32
        )
        sequence[np.arange(len(tokens.hashes)) + radius * (tokens.owners + 1)] = (
            self._numbers(tokens.hashes)
        )
        return sequence

    def _numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Map token hashes to IDs. The buckets are numbered first, followed by the vocabulary tokens."""
        vocab_indices = self._index.find(hashes)
        buckets = (hashes >> BUCKET_SHIFT).astype(np.uint32) % self._n_buckets
        return np.where(vocab_indices < 0, buckets, vocab_indices + self._n_buckets)

    def _layers(self, flat_array: np.ndarray) -> dict[str, np.ndarray]:
        parts = np.split(flat_array, self._layer_bounds[1:-1])
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(self._shapes.items(), parts)
        }
