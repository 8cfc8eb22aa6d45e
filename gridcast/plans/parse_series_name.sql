-- Prefix and region of each dataset name, and the region's price column name.
SELECT dataset_id, trim(CASE WHEN instr(name, '_') > 0 THEN split_part(name, '_', 1) END) AS prefix, trim(CASE WHEN instr(name, '_') > 0 THEN substr(name, instr(name, '_') + 1) END) AS region, 'price_' || trim(CASE WHEN instr(name, '_') > 0 THEN substr(name, instr(name, '_') + 1) END) AS price_column FROM datasets
