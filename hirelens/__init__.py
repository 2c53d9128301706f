"""hirelens: Spark jobs for a job-advert field experiment.

The package screens board adverts against their employer pages, enriches the
qualified ones into publishable HTML and schema.org records, audits published
posts for dead links and soft 404s, and assigns page views to experiment arms in
batch or as a stream. Every job is a DataFrame-in, DataFrame-out function built
from native Spark expressions; network and model access is passed in by the
caller.
"""

__version__ = "0.1.0"
