"""Model evaluation metrics."""

import numpy as np
import pandas as pd


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    num_positives = is_positive.sum()
    return (
        scores.rank()[is_positive].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * (~is_positive).sum())


def root_mean_square(errors: pd.Series) -> float:
    return float(np.sqrt((errors**2).mean()))


def unexplained_variance_ratio(customers: pd.DataFrame) -> float:
    """Return the within-segment share of the total sum of squares of standardized RFM features."""
    features = pd.DataFrame(
        {
            "recency": customers.recency_days.astype(float),
            "frequency": np.log(customers.billed_rentals),
            "spend": np.log1p(customers.spend.astype(float).clip(lower=0)),
        }
    )
    features = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    residuals = features - features.groupby(customers.segment).transform("mean")
    return (residuals**2).to_numpy().sum() / (features**2).to_numpy().sum()
