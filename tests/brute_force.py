"""Brute-force reference implementations of the operators, for small inputs."""

from fractions import Fraction

import numpy as np


def streak_lengths(values, predicate):
    streak, lengths = 0, []
    for value in values:
        if value is not None:
            streak = streak + 1 if predicate(value) else 0
        lengths.append(None if value is None else streak)
    return lengths


def rows_since_last_event(flags):
    event_indices = [index for index, flag in enumerate(flags) if flag]
    return [
        (
            index
            - max(event_index for event_index in event_indices if event_index <= index)
            if event_indices and event_indices[0] <= index < event_indices[-1]
            else None
        )
        for index in range(len(flags))
    ]


def trailing_means(values, window_size):
    windows = (
        values[max(0, end - window_size) : end] for end in range(1, len(values) + 1)
    )
    non_null_windows = (
        [value for value in window if value is not None] for window in windows
    )
    return [
        sum(window) / len(window) if window else None for window in non_null_windows
    ]


def centred_means(values, window_size):
    def mean_at(centre):
        indices = range(centre - window_size // 2, centre + window_size // 2 + 1)
        window = [values[min(max(index, 0), len(values) - 1)] for index in indices]
        if None in window:
            return None
        return float(
            round(sum(Fraction(repr(value)) for value in window) / window_size, 2)
        )

    return [mean_at(centre) for centre in range(len(values))]


def haversine_km(lat1, lon1, lat2, lon2):
    delta_lat = np.radians(lat2 - lat1)
    delta_lon = np.radians(lon2 - lon1)
    cos_lat_product = np.cos(np.radians(lat1)) * np.cos(np.radians(lat2))
    haversine = (
        np.sin(delta_lat / 2) ** 2 + cos_lat_product * np.sin(delta_lon / 2) ** 2
    )
    return 2 * 6371.0088 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def distance_matrix(positions):
    lat, lon = np.array(positions, float).T
    return haversine_km(lat[:, None], lon[:, None], lat, lon)


def dbscan(positions, weights, radius_km, min_weight):
    """Return each point's role and cluster label. Clusters are numbered in input order."""
    adjacency = distance_matrix(positions) <= radius_km
    is_core = adjacency @ np.array(weights) >= min_weight
    labels = np.full(len(is_core), -1)
    for seed in np.flatnonzero(is_core):
        if labels[seed] < 0:
            cluster_id, frontier = labels.max() + 1, [seed]
            while frontier:
                new_members = np.flatnonzero(adjacency[frontier.pop()] & (labels < 0))
                labels[new_members] = cluster_id
                frontier.extend(new_members[is_core[new_members]])
    roles = np.where(is_core, "core", np.where(labels >= 0, "border", "noise"))
    return list(zip(roles.tolist(), labels.tolist()))


def pair_counts(time, event, score):
    """Count comparable, concordant and tied pairs."""
    time, event, score = map(np.asarray, (time, event, score))
    counts = np.zeros(3, int)
    for i in np.flatnonzero(event):
        comparable_scores = score[(time > time[i]) | (time == time[i]) & ~event]
        counts += (
            len(comparable_scores),
            (comparable_scores < score[i]).sum(),
            (comparable_scores == score[i]).sum(),
        )
    return tuple(counts.tolist())


def c_index(time, event, score):
    comparable, concordant, tied = pair_counts(time, event, score)
    return (concordant + tied / 2) / comparable


def cumulative_hazard(time, event, horizon):
    event_times = np.unique(time[event & (time <= horizon)])
    return sum((event & (time == t)).sum() / (time >= t).sum() for t in event_times)


def cox_loss(time, event, log_risk):
    risk_set_sums = {t: np.exp(log_risk[time >= t]).sum() for t in set(time[event])}
    return np.mean(np.log([risk_set_sums[t] for t in time[event]]) - log_risk[event])


def cox_gradient(time, event, x, coefficients):
    """Return the gradient of the log partial likelihood, averaged over events."""
    risk = np.exp(x @ coefficients)
    gradient = x[event].sum(axis=0)
    for t, n_events in zip(*np.unique(time[event], return_counts=True)):
        gradient = gradient - n_events * np.average(x[time >= t], 0, risk[time >= t])
    return gradient / event.sum()


def fit_boosted_trees(time, event, x, thresholds, n_trees, max_depth, learning_rate):
    """Fit boosted Cox trees by exhaustive split search; return them and the loss after each."""
    at_risk = (time[:, None] >= time[event]).astype(float)
    log_risk = np.zeros(len(time))
    trees = []
    losses = []

    def grow_tree(node_mask, remaining_depth):
        def score_node(mask):
            return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

        best_split, min_gain = None, 1e-9
        for feature, feature_thresholds in enumerate(
            thresholds if remaining_depth else ()
        ):
            for threshold in feature_thresholds:
                child_masks = node_mask & (x[:, feature] <= threshold), node_mask & (
                    x[:, feature] > threshold
                )
                gain = sum(map(score_node, child_masks)) - score_node(node_mask)
                if (
                    gain > min_gain
                    and min(hessian[mask].sum() for mask in child_masks) >= 1
                ):
                    best_split, min_gain = (feature, threshold, child_masks), gain * (
                        1 + 1e-9
                    )
        if best_split is None:
            log_risk[node_mask] += (
                leaf_value := -learning_rate
                * gradient[node_mask].sum()
                / (hessian[node_mask].sum() + 1)
            )
            return leaf_value
        return [
            *best_split[:2],
            *(grow_tree(mask, remaining_depth - 1) for mask in best_split[2]),
        ]

    for _ in range(n_trees):
        risk_weights = at_risk * np.exp(log_risk)[:, None]
        risk_weights /= risk_weights.sum(axis=0)
        gradient, hessian = risk_weights.sum(axis=1) - event, (
            risk_weights * (1 - risk_weights)
        ).sum(axis=1)
        trees.append(grow_tree(np.ones(len(time), bool), max_depth))
        losses.append(cox_loss(time, event, log_risk))
    return trees, losses


def standardise(values, train_rows=slice(None)):
    imputed = np.where(
        np.isnan(values), np.nanmedian(values[train_rows], axis=0), values
    )
    return (imputed - imputed[train_rows].mean(axis=0)) / imputed[train_rows].std(
        axis=0
    )
