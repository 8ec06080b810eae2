"""Reports, audits and fraud signals, implemented as DataFrame transformations."""
