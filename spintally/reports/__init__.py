"""Charts, audience and behaviour reports, sketches and data-quality audits."""
