"""retainly: retention analytics for AI-agent product exports, built on Spark.

From four exports (agents, their runs, the tool and LLM calls inside runs, and categorical
labels per agent) it assigns every agent a retention segment, rolls runs and calls up into
agent-level features, and explains success with crosstabs, rank tests, correlations,
random forests, logistic regression and tree attributions.

Every operator takes DataFrames and returns a lazy DataFrame, so Catalyst plans the whole
chain; facts are reduced to agent grain before they are joined.
"""

from retainly.session import checkpoint_dir, get_session

__all__ = ["checkpoint_dir", "get_session"]
