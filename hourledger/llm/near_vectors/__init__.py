"""Near-duplicate detection for embeddings."""

from hourledger.llm.near_vectors.links import link_near_vectors
from hourledger.llm.near_vectors.routing import Nearness

__all__ = ["Nearness", "link_near_vectors"]
