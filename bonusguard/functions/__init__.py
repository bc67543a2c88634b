"""Column-level building blocks: id normalization, ISO calendar and the bonus ladder."""
