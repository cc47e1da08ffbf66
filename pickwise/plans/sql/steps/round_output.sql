SELECT champion, role,
    printf('%.1f', win_rate)::DOUBLE AS win_rate_1, printf('%.2f', win_rate)::DOUBLE AS win_rate_2,
    printf('%.3f', win_rate)::DOUBLE AS win_rate_3, printf('%.4f', win_rate)::DOUBLE AS win_rate_4
FROM {{item_role_stats}}
