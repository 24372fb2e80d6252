-- Both baselines' forecasts for a relation named hours, which has is_scored and each slot's usual change.
SELECT *,
    if(is_scored, if(model = 'naive', 0, coalesce(usual_gs, 0)), NULL) AS pred_diff_gs,
    if(is_scored, if(model = 'naive', 0, coalesce(usual_reg, 0)), NULL) AS pred_diff_reg,
    if(is_scored, round_even(greatest((gs_user_lag::DOUBLE + 0.1) * exp(pred_diff_gs) - 0.1, 0), 0), NULL)::BIGINT
        AS pred_gs_user,
    if(is_scored, round_even(greatest((reg_user_lag::DOUBLE + 0.1) * exp(pred_diff_reg) - 0.1, 0), 0), NULL)::BIGINT
        AS pred_reg_user,
    pred_gs_user + pred_reg_user AS pred_target
FROM (SELECT *, unnest(['naive', 'slot_mean']) AS model FROM hours)
