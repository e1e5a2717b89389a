"""Writers: the raw zone and its landing manifest, the processed zone and the
fact table."""
