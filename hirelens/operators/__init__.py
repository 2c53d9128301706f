"""DataFrame-in, DataFrame-out jobs. Compose them with ``DataFrame.transform``."""
