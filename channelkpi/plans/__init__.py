"""Multi-step pipelines that publish their results: the daily run and the refresh jobs."""
