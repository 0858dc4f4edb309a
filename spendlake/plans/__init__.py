"""Complete jobs over a staging folder: lake builds, reports, audits, supplier analyses."""
