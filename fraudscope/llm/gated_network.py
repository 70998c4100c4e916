"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of words. Each word enters as the mean of several embeddings, found by hashes
of the word itself and of the characters it starts and ends with.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

Parameters = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def new_parameters(buckets: int, width: int, state: int, seed: int = 0) -> Parameters:
    random = np.random.default_rng(seed)

    def normal(*shape: int, scale: float) -> np.ndarray:
        return (random.standard_normal(shape) * scale).astype(np.float32)

    out = {"embedding": normal(buckets, width, scale=0.3), "attend": normal(2 * state, scale=0.1)}
    for way in ("forth", "back"):
        out |= {
            f"{way}_in": normal(width, 3 * state, scale=width**-0.5),
            f"{way}_bias": np.zeros(3 * state, np.float32),
            f"{way}_gates": normal(state, 2 * state, scale=state**-0.5),
            f"{way}_new": normal(state, state, scale=state**-0.5),
        }
    return out | {"out": normal(2 * state, scale=0.1), "out_bias": np.zeros(1, np.float32)}


@dataclass
class Pass:
    """What one direction leaves for its gradient: states, gates and candidates by step."""

    states: np.ndarray
    steps: list[tuple] = field(default_factory=list)


def run(inputs: np.ndarray, real: np.ndarray, p: Parameters, way: str, keep: bool) -> Pass:
    """States after each word; ``inputs`` are (step, window, 3 x state), ``real`` marks words."""
    length, windows, wide = inputs.shape
    state = wide // 3
    h = np.zeros((windows, state), np.float32)
    out = Pass(np.empty((length, windows, state), np.float32))
    for t in range(length) if way == "forth" else range(length - 1, -1, -1):
        gates = sigmoid(inputs[t, :, : 2 * state] + h @ p[f"{way}_gates"])
        stay, reset = gates[:, :state], gates[:, state:]
        turned = h @ p[f"{way}_new"]
        new = np.tanh(inputs[t, :, 2 * state :] + reset * turned)
        moved = (1 - stay) * (new - h) * real[t][:, None]
        if keep:
            out.steps.append((t, h, stay, reset, turned, new))
        h = h + moved
        out.states[t] = h
    return out


def pooled(states: np.ndarray, real: np.ndarray, p: Parameters) -> tuple[np.ndarray, np.ndarray]:
    """Attention over the words of a window: its weights and the weighted mean of states."""
    energy = np.where(real, states @ p["attend"], -1e9)
    weight = np.exp(energy - energy.max(0))
    weight /= weight.sum(0)
    return weight, np.einsum("twh,tw->wh", states, weight)


def window_logits(projected: dict[str, np.ndarray], at: np.ndarray, real: np.ndarray, p: Parameters) -> np.ndarray:
    """Logit of each window; ``projected`` has every word's input to either direction."""
    states = [run(projected[way][at], real, p, way, False).states for way in ("forth", "back")]
    return pooled(np.concatenate(states, axis=2), real, p)[1] @ p["out"] + p["out_bias"]


def project(words: np.ndarray, p: Parameters) -> dict[str, np.ndarray]:
    """Inputs of words, given as rows of embedding numbers."""
    entered = p["embedding"][words[:, 0]]
    for k in range(1, words.shape[1]):
        entered += p["embedding"][words[:, k]]
    entered /= words.shape[1]
    return {way: entered @ p[f"{way}_in"] + p[f"{way}_bias"] for way in ("forth", "back")}


def gradients(words: np.ndarray, real: np.ndarray, labels: np.ndarray, p: Parameters) -> tuple[float, Parameters]:
    """Mean log loss of windows (step, window, embedding numbers) and its gradient."""
    length, windows, hashes = words.shape
    entered = p["embedding"][words].mean(2)
    passes = {way: run(entered @ p[f"{way}_in"] + p[f"{way}_bias"], real, p, way, True) for way in ("forth", "back")}
    states = np.concatenate([passes["forth"].states, passes["back"].states], axis=2)
    weight, mean = pooled(states, real, p)
    chance = sigmoid(mean @ p["out"] + p["out_bias"])
    loss = -np.mean(np.log(np.where(labels == 1, chance, 1 - chance) + 1e-7))
    wrong = ((chance - labels) / windows).astype(np.float32)
    g = {"out": wrong @ mean, "out_bias": wrong.sum(keepdims=True)}
    to_mean = wrong[:, None] * p["out"]
    toward = np.einsum("twh,wh->tw", states, to_mean)
    to_energy = weight * (toward - (weight * toward).sum(0))
    g["attend"] = np.einsum("tw,twh->h", to_energy, states)
    to_states = weight[:, :, None] * to_mean + to_energy[:, :, None] * p["attend"]
    state = len(p["forth_new"])
    to_entered = np.zeros_like(entered)
    for k, way in enumerate(("forth", "back")):
        gates_g, new_g = np.zeros_like(p[f"{way}_gates"]), np.zeros_like(p[f"{way}_new"])
        to_inputs = np.zeros((length, windows, 3 * state), np.float32)
        carry = np.zeros((windows, state), np.float32)
        for t, h, stay, reset, turned, new in reversed(passes[way].steps):
            total = carry + to_states[t, :, k * state : (k + 1) * state]
            live = total * real[t][:, None]
            to_new = live * (1 - stay) * (1 - new * new)
            to_gates = np.concatenate(
                [live * (h - new) * stay * (1 - stay), to_new * turned * reset * (1 - reset)], axis=1
            )
            through = to_new * reset
            to_inputs[t] = np.concatenate([to_gates, to_new], axis=1)
            gates_g += h.T @ to_gates
            new_g += h.T @ through
            carry = total - live * (1 - stay) + to_gates @ p[f"{way}_gates"].T + through @ p[f"{way}_new"].T
        g |= {f"{way}_gates": gates_g, f"{way}_new": new_g, f"{way}_bias": to_inputs.sum((0, 1))}
        g[f"{way}_in"] = np.tensordot(entered, to_inputs, ((0, 1), (0, 1)))
        to_entered += to_inputs @ p[f"{way}_in"].T
    g["embedding"] = np.zeros_like(p["embedding"])
    flat = words.reshape(-1, hashes)
    share = (to_entered / hashes).reshape(len(flat), -1)
    for k in range(share.shape[1]):
        g["embedding"][:, k] = np.bincount(flat.ravel(), np.repeat(share[:, k], hashes), len(p["embedding"]))
    return float(loss), g


def trained(
    words: np.ndarray, real: np.ndarray, labels: np.ndarray, p: Parameters, epochs: int, batch: int = 256,
    rate: float = 0.01, dropped: float = 0.3, seed: int = 0,
) -> Parameters:
    """Adam over shuffled batches of windows. Inputs are as in :func:`gradients`.

    A share of the embedding numbers is replaced by 0 at random each time, so that the network
    learns from all inputs of a word and not from single rare ones.
    """
    random = np.random.default_rng(seed)
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    turn, total = 0, epochs * -(-len(labels) // batch)
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for start in range(0, len(order), batch):
            mine = order[start : start + batch]
            seen = np.where(random.random(words[:, mine].shape, np.float32) < dropped, 0, words[:, mine])
            _, g = gradients(seen, real[:, mine], labels[mine], p)
            turn += 1
            step = rate * (1 - turn / (total + 1)) * np.sqrt(1 - 0.99**turn) / (1 - 0.9**turn)
            for k, v in p.items():
                mean[k] += 0.1 * (g[k] - mean[k])
                square[k] += 0.01 * (g[k] * g[k] - square[k])
                v -= (step * mean[k] / (np.sqrt(square[k]) + 1e-7)).astype(np.float32)
    return p
