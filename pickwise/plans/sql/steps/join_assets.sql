SELECT match_id, seat, champion, icon, splash
FROM {{flatten_picks}} LEFT JOIN {{asset_alias_index}} ON alias = champion
