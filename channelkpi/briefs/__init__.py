"""Visit briefs: build requests for a text model, then validate and cache its replies."""
