"""Models trained on a site's text and link graph, each with an evaluation metric."""
