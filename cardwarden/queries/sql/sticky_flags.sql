SELECT seq, 'limit_change' IN flags AS limit_change_flag, 'close_to_limit' IN flags AS close_to_limit_flag,
    'freq' IN flags AS freq_flag, 'limit' IN flags AS limit_flag, 'micro' IN flags AS micro_flag,
    'card_copy' IN flags AS card_copy_flag, 'rounded' IN flags AS rounded_flag, 'identical' IN flags AS identical_flag,
    'geo' IN flags AS geo_flag, 'value' IN flags AS value_flag,
    len(hits)::INTEGER AS n_own_hits, len(flags) > 0 AND len(hits) = 0 AS inherited_only
FROM snapshot_rows
