SELECT * FROM cleaned_manifest
