-- All-time distinct projects, workflows and agents of the activity table.
SELECT
  COUNT(DISTINCT project_group_id) AS num_projects,
  COUNT(DISTINCT project_id) AS num_workflows,
  COUNT(DISTINCT user_employee_code) AS num_agents
FROM agent_productivity
